"""Scores, mixtures, packing, fingerprints, archives and licences.  All texts are made up for the tests."""

import io
import os
import random
import re
import textwrap
import zipfile
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpora import frame, odd_texts, rows_by_id, sha, words

from tessera.llm import fingerprints, licenses, mixing, packing, toxicity, warc

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = toxicity.toxicity(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    rows = scored.where("held_out").select("score", "predicted", "toxic").collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    found = Counter((r.toxic, r.predicted) for r in rows)
    assert found[1, 1] >= 0.75 * (found[1, 1] + found[1, 0]) and found[0, 1] <= 0.005 * (found[0, 0] + found[0, 1]), found


def test_model_is_sparse_and_learns():
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcdefghij", k=30)) + (" vile" if i % 3 == 0 else "") for i in range(600)]
    model = toxicity.fit_ftrl([np.unique(toxicity.patterns(t)) for t in texts], np.array([i % 3 == 0 for i in range(600)], dtype=int))
    assert len(model.places) < 2_000
    import pandas as pd
    low, empty, high = toxicity.score_texts(pd.Series(["a b c d", None, "a b vile c"]), model)
    assert low < 0.5 < high and empty < 0.5


def test_toxicity_without_labels(spark):
    docs = frame(spark, odd_texts()[:5])
    labels = spark.createDataFrame([(1, None)], "doc_id bigint, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    assert all(r.score < 0.01 for r in toxicity.toxicity_scores_frame(docs, model).collect())
    assert toxicity.keep_below(docs, model, 0.5).columns == docs.columns


def test_source_targets():
    assert mixing.source_targets([100, 100, 100], [5, 2, 1], 3) == pytest.approx([187.5, 75, 37.5])
    assert mixing.source_targets([10, 100, 100], [5, 2, 1], 3) == pytest.approx([30, 120, 60])
    assert mixing.source_targets([0, 0], [5, 2], 3) == [0, 0]


def test_fit_budget_is_exact_where_it_can_be():
    rng = np.random.default_rng(3)
    for _ in range(50):
        lengths = np.sort(rng.choice(np.arange(1, 3_000), 40, replace=False))
        counts = rng.integers(1, 30, 40)
        budget = int(rng.integers(1, (lengths * counts).sum()))
        taken = mixing.fit_budget(lengths, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all() and 0 <= budget - (lengths * taken).sum() <= lengths[0]
    assert list(mixing.fit_budget(np.array([6, 10]), np.array([3, 3]), 16)) == [1, 1]


@pytest.mark.parametrize("few", [True, False])
def test_mix_sources(spark, small, few):
    if few:
        texts = odd_texts()
        docs = frame(spark, texts, [[None, "a", "B", "ä"][i % 4] for i in range(len(texts))])
    else:
        docs = spark.read.parquet(f"{small}/documents.parquet")
    rows = {r.doc_id: r for r in docs.collect()}
    got = mixing.mix_sources_frame(docs).collect()
    assert {r.doc_id for r in got} == set(rows) and len(got) == len(rows)
    sources = sorted({r.source for r in rows.values()}, key=lambda s: (s is None, s or ""))
    sizes = [sum(len(words(r.text)) for r in rows.values() if r.source == s) for s in sources]
    targets = dict(zip(sources, mixing.source_targets(sizes, [(5, 2, 1)[i % 3] for i in range(len(sources))], 3)))
    taken = Counter()
    for r in got:
        source = rows[r.doc_id].source
        assert r["size"] == len(words(rows[r.doc_id].text)) and r.source_size == sizes[sources.index(source)]
        assert r.target == pytest.approx(targets[source]) and r.taken in {r["size"] * k for k in range(4)}
        taken[source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= max(2, 0.01 * targets[s]) for s in sources), (taken, targets)
    again = mixing.mix_sources_frame(docs.repartition(7)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))


def test_tokens_equal_the_tokenizer():
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(TOKENIZER)
    texts = [t or "" for t in odd_texts()] + [" a  b\n c \n\n d\t e", "  x", "x  ", "  a  b", "it's we'll 12 3<|endoftext|> 4", "a \x1c b", " ", "\n a"]
    texts += ["a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|>y z", " lead", "a  b c", "a \nb", "one two", "one\n two three"]
    assert plain.encode(texts[-7], add_special_tokens=False).ids == [50256]
    got = packing.TokenBytes(TOKENIZER).encode(texts)
    for text, ids in zip(texts, got):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text[:80]


def check_packed(rows, docs, capacity):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(TOKENIZER)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(docs)
    for doc_id, text in docs.items():
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        found, at = sorted(pieces[doc_id], key=lambda r: r.piece), 0
        assert [r.piece for r in found] == list(range(len(found)))
        for r in found:
            assert r.start == at and r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            assert r.length == capacity or r.piece == 0
            at += r.length
        assert at == len(ids)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences), -(-sum(r.length for r in rows) // capacity)


@pytest.mark.parametrize("capacity", [64, 2048])
def test_pack_documents(spark, capacity):
    texts = odd_texts()
    rows = packing.pack_documents_frame(frame(spark, texts), TOKENIZER, capacity).collect()
    used, least = check_packed(rows, dict(enumerate(texts)), capacity)
    assert used <= 1.05 * least + 1


def test_pack_table(spark, small):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    used, least = check_packed(packing.pack_documents(spark, small).collect(), docs, 2048)
    assert used <= 1.01 * least + 1


def test_repeated_and_unnamed_rows_are_packed_each(spark):
    docs = frame(spark, ["a b c"] * 2).union(frame(spark, ["a b c"])).selectExpr("nullif(doc_id, 1) doc_id", "text")
    rows = packing.pack_documents_frame(docs, TOKENIZER).collect()
    assert sorted(r.offset for r in rows) == [0, 4, 8] and len({r.sequence_id for r in rows}) == 1
    assert packing.pack_documents_frame(docs.limit(0), TOKENIZER).count() == 0


def test_fingerprints(spark):
    texts = odd_texts()
    got = {r.doc_id: r for r in fingerprints.fingerprints_frame(frame(spark, texts)).collect()}
    assert set(got) == set(range(len(texts)))
    for i, text in enumerate(texts):
        own, after = text or "", texts[i - 1] or ""
        half = len(own) // 2
        assert got[i].n_chars == len(own) and got[i].edited_sha256 == sha(own[:len(own) - half] + after[:half])
        assert 0 <= got[i].near_edited <= 1 and 0 <= got[i].near_next <= 1
    prints = {(t or ""): got[i].fingerprint for i, t in enumerate(texts)}
    assert all(got[i].fingerprint == prints[t or ""] for i, t in enumerate(texts))
    long = [got[i] for i, t in enumerate(texts) if len(t or "") > 1_000]
    assert np.mean([r.near_edited for r in long]) > 0.4 > 0.2 > np.median([r.near_next for r in long])


def test_fingerprints_of_one_document_and_none(spark):
    docs = frame(spark, ["abcdef"])
    assert fingerprints.fingerprints_frame(docs).first()[1:3] == (6, sha("abcabc"))
    assert fingerprints.fingerprints_frame(docs.limit(0)).count() == 0


def test_anchors_do_not_depend_on_context():
    rng = random.Random(2)
    text = "".join(rng.choices("abcdefgh ", k=5_000))
    own, moved = fingerprints.fingerprint(text), fingerprints.fingerprint("something else " + text)
    assert own.tolist() == moved.tolist()[len(moved) - len(own):]


@pytest.mark.parametrize("few_pairs", [0, 8, 1_000])
def test_common_anchors_are_the_longest_common_sequence(monkeypatch, few_pairs):
    monkeypatch.setattr(fingerprints, "FEW_PAIRS", few_pairs)
    monkeypatch.setattr(fingerprints, "ROW_BITS", 7)
    rng = random.Random(few_pairs)
    for kinds in [1, 2, 5, 40] * 10:
        a, b = ([rng.randrange(kinds) for _ in range(rng.randrange(60))] for _ in "ab")
        row = [0] * (len(b) + 1)
        for x in a:
            row, above = [0], row
            for j, y in enumerate(b):
                row.append(above[j] + 1 if x == y else max(above[j + 1], row[j]))
        assert fingerprints.common_anchors(np.array(a, dtype="<u4"), np.array(b, dtype="<u4")) == row[-1]


def test_copies_of_repetitive_texts_are_alike():
    rng = random.Random(5)
    passage, *others = ["".join(rng.choices("abcdefgh ", k=400)) for _ in range(12)]
    text = "".join(passage + x for x in others)
    alike = lambda a, b: fingerprints.likeness(fingerprints.fingerprint(a), fingerprints.fingerprint(b))
    assert alike(text, text[400:]) > 0.9 and alike(passage * 50, passage * 49 + "end") > 0.9
    assert 0.4 < alike(passage * 50, passage * 25 + "".join(rng.choices("ijklmnop ", k=10_000))) < 0.6


def test_short_and_densely_edited_texts_are_alike():
    rng = random.Random(6)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    alike = lambda a, b: fingerprints.likeness(fingerprints.fingerprint(a), fingerprints.fingerprint(b))
    for size in [54, 60, 80, 100, 125] * 20:
        text = letters(size)
        assert 0 < alike(text, text[:size - size // 2] + letters(size // 2)) < 1
    stretches = [letters(55) for _ in range(200)]
    assert alike("one".join(stretches), "two".join(stretches)) > 0.6
    assert alike(letters(5_000), letters(5_000)) < 0.01


def pages(spark, htmls, first=0):
    rows = [(first + i, [f"http://example.com/ä b/{i}\r\nX: y", None][i % 2], h, "x") for i, h in enumerate(htmls)]
    return spark.createDataFrame(rows, "page_id bigint, url string, html string, payload string")


@pytest.mark.parametrize("least", [0, 5])
def test_archive_round_trip(spark, least):
    htmls = [None, "", "<p>é</p>", "<p>é</p>", "ab", "ab", "x" * 300_000, "a\r\n\r\nb", None, "<p>é</p>"]
    got = {r.page_id: r for r in warc.archive_pages_frame(pages(spark, htmls), least).collect()}
    assert set(got) == set(range(len(htmls)))
    for i, html in enumerate(htmls):
        payload, first = (html or "").encode(), min(j for j, h in enumerate(htmls) if (h or "") == (html or ""))
        again = first if first < i and len(payload) >= least else None
        assert (got[i].refers_to, got[i].record_type) == (again, "response" if again is None else "revisit")
        assert got[i].payload_bytes == len(payload) and (again is not None or got[i].payload == payload)
        assert got[i].payload_digest == got[first].payload_digest
    assert got[0].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    double = pages(spark, ["a"]).union(pages(spark, ["a"])).union(pages(spark, ["a"]).selectExpr("cast(null as bigint) page_id", "url", "html", "payload"))
    assert [r.page_id for r in warc.archive_pages_frame(double).collect()] == [0]
    assert warc.archive_pages_frame(double.limit(0)).count() == 0


def test_member_ranges_in_a_zip64_package():
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        with package.open("a", "w", force_zip64=True) as member:
            member.write(b"first")
        package.writestr("packed", b"x" * 99, zipfile.ZIP_DEFLATED)
        package.writestr("b", b"second")
    found = warc.member_ranges(file)
    assert {k: file.getvalue()[a:a + n] for k, (a, n) in found.items()} == {"a": b"first", "b": b"second"}


def test_license_scan(spark):
    from importlib.resources import files

    mit = (files("tessera.llm") / "license_texts" / "MIT.txt").read_text()
    texts = ["MIT Licence text", "Copyright (c) 2020 Someone\n\n" + mit.upper().replace(",", " ;"), mit + " and more",
             mit.replace("copyright holders", "copyright owners").replace("\n\n", "\n"), "Some prose.\nreleased under the MIT licence\nMore prose.", None, ""]
    got = rows_by_id(licenses.license_scan_frame(frame(spark, texts)), "license", "notices")
    assert got == {0: (None, []), 1: ("MIT", []), 2: (None, []), 3: ("MIT", []), 4: (None, ["MIT"]), 5: (None, []), 6: (None, [])}


def test_every_license_text_is_found(spark):
    known = licenses.known_licenses()
    assert len({d for d, _, _ in known}) == len(known) and len(known) >= 20


def test_long_licenses_are_known_as_whole_texts(spark):
    from importlib.resources import files

    names = ["Apache-2.0", "Artistic-1.0-Perl", "CC0-1.0", "GFDL-1.2", "GFDL-1.3", "GPL-1.0", "GPL-2.0", "GPL-3.0",
             "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MPL-1.1", "MPL-2.0"]
    whole = [(files("tessera.llm") / "license_texts" / f"{n}.txt").read_text("utf-8") for n in names]
    assert all(len(t) > 5_000 for t in whole)

    def wrapped(text, width):
        parts = text.split("\n\n")
        return "\n\n".join(x if re.search(r"(?i)copyright (\(c\)|\[)|^\s*$", x) else textwrap.fill(" ".join(x.split()), width) for x in parts)

    texts = whole + [wrapped(t, width) for width in (50, 66, 79, 10_000) for t in whole]
    got = rows_by_id(licenses.license_scan_frame(frame(spark, texts)), "license")
    assert [got[i][0] for i in range(len(texts))] == names * 5
    gpl = whole[names.index("GPL-2.0")]
    moved = gpl.replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA")
    parts = [whole[0].split("   APPENDIX:")[0], gpl.split("END OF TERMS")[0], moved, whole[0][:9_000], gpl.replace("freedom", "duty")]
    got = rows_by_id(licenses.license_scan_frame(frame(spark, parts)), "license")
    assert got == {0: ("Apache-2.0",), 1: ("GPL-2.0",), 2: ("GPL-2.0",), 3: (None,), 4: (None,)}


def test_license_files_with_and_without_titles(spark):
    from importlib.resources import files

    text = lambda name: (files("tessera.llm") / "license_texts" / f"{name}.txt").read_text("utf-8")
    line = "\n\nCopyright (c) 2020, Someone\nAll rights reserved.\n\n"
    titled = [("MIT", "MIT License"), ("MIT", "The MIT License (MIT)"), ("MIT", "# MIT Licence"), ("ISC", "ISC License"), ("Zlib", "zlib License"),
              ("BSD-3-Clause", "BSD 3-Clause License"), ("BSD-2-Clause", "BSD 2-Clause License"), ("0BSD", "BSD Zero Clause License"), ("MIT", "")]
    others = [("GPL-3.0", text("GPL-3.0").split("29 June 2007")[1]), ("Apache-2.0", text("Apache-2.0").split("apache.org/licenses/", 1)[1]),
              (None, "MIT License"), (None, "ISC License" + line + text("MIT"))]
    got = rows_by_id(licenses.license_scan_frame(frame(spark, [title + line + text(name) for name, title in titled] + [t for _, t in others])), "license")
    assert [got[i][0] for i in range(len(got))] == [name for name, _ in titled + others]


def test_license_scan_of_table(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").collect()
    got = rows_by_id(licenses.license_scan(spark, small), "notices")
    assert {r.doc_id for r in docs if "Released under the MIT License." in r.text.split("\n")} == {i for i, (n,) in got.items() if "MIT" in n}
