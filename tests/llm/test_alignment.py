"""Two tokenizers over the same texts, against a plain version that compares all tokens of a text.  All texts are made up."""

import hashlib
import os
from collections import Counter

import pytest
from corpora import frame, odd_texts

from tessera.llm import alignment, tokens

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


@pytest.fixture(scope="module")
def tokenizers():
    import sentencepiece
    from tokenizers import Tokenizer
    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    return a, b


def plain_version(tokenizers, texts):
    a, b = tokenizers
    bytes_a, bytes_b = tokens.byte_level_tokens(a), tokens.piece_tokens(b)
    found, counts = [], Counter()
    for text in texts:
        ids_a, ids_b = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        same = b"".join(bytes_a[i] for i in ids_a) == b"".join(bytes_b[i] for i in ids_b) == (" " + (text or "")).encode()
        if not text or not same:
            found.append(None)
            continue
        spans = []
        for ids, of in ((ids_a, bytes_a), (ids_b, bytes_b)):
            at, out = 0, []
            for i in ids:
                out.append((at, at := at + len(of[i]), i))
            spans.append(out)
        links, start = [], 0
        for x in spans[0]:
            while spans[1][start][1] <= x[0]:
                start += 1
            j = start
            while j < len(spans[1]) and spans[1][j][0] < x[1]:
                links.append((x[2], spans[1][j][2]))
                j += 1
        counts.update(links)
        ends = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = [[[], []] for _ in ends]
        for side in (0, 1):
            g = 0
            for _, end, i in spans[side]:
                groups[g][side].append(str(i))
                g += end == ends[g]
        written = ";".join("|".join(",".join(s) for s in g) for g in groups)
        found.append((len(ids_a), len(ids_b), len(ends), links, hashlib.sha256(written.encode()).hexdigest()))
    most = Counter()
    for (_, i), n in counts.items():
        most[i] = max(most[i], n)
    return [(0, 0, 0, 0, 0, 0, "") if f is None else
            (*f[:3], len(f[3]), sum(counts[x] == most[x[1]] for x in f[3]), sum(counts[x] for x in f[3]), f[4]) for f in found]


ODD = ["a  b", "a   b \n c", " lead", "trail ", "\n", "x\n y", "x \ny", "tab\t\tend\t", "a <|endoftext|> </s> <0x41> b", "low ▁ line", "▁", "\x00 \x1c a", "é é a　b",
       "漢字かな 😀👩‍👩‍👧 ß", "x" * 5000, "don't stop, 12345 67", "\r\n\r\n a\r", "i \xa0 j", "\u0085 k"]


def test_matches_plain_version(spark, tokenizers):
    texts = odd_texts() + ODD
    want = plain_version(tokenizers, texts)
    got = alignment.align_tokenizers_frame(frame(spark, texts).repartition(3), *FILES)
    rows = {r.doc_id: r for r in got.collect()}
    assert sorted(rows) == list(range(len(texts)))
    for i, w in enumerate(want):
        assert tuple(rows[i][c] for c in COLUMNS) == w, texts[i]


def test_matches_plain_version_on_a_table(spark, tokenizers, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    kept = docs.collect()
    want = dict(zip([r.doc_id for r in kept], plain_version(tokenizers, [r.text for r in kept])))
    got = alignment.align_tokenizers_frame(docs, *FILES).collect()
    assert len(got) == len(want) and all(tuple(r[c] for c in COLUMNS) == want[r.doc_id] for r in got)


def test_small_blocks_and_forgotten_words_change_nothing(tokenizers, monkeypatch):
    import pyarrow as pa
    texts = [t or "" for t in odd_texts()] + ODD
    aligner = alignment.WordAligner(*FILES)
    digests = lambda part: [*alignment._block(aligner, pa.array(range(len(part))), part)][-1]["groups_sha256"].to_pylist()
    whole = digests(texts)
    monkeypatch.setattr(alignment, "REMEMBERED", 10)
    assert [d for t in texts for d in digests([t])] == whole


def test_missing_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, None)], "doc_id bigint, text string")
    rows = alignment.align_tokenizers_frame(docs, *FILES).collect()
    assert sorted((r.doc_id is None, r.n_a, r.count_sum) for r in rows) == [(False, 0, 0), (False, 2, 4), (True, 2, 4)]
    assert alignment.align_tokenizers_frame(docs.limit(0), *FILES).count() == 0
