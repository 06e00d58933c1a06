import json
import random

from tessera.plans import documents, survey
from tessera.sources.fixed_width import read_numbered_lines


def _lines(spark, rows):
    return spark.createDataFrame(list(enumerate(rows, start=1)), "line_no long, line string")


# made-up survey records: one clean, one with letters in a field, one cut short
REC_OK = "2019" "1" "1520" "0000012345" "34" "2" "2" "111" "52" "040" "0052000"
REC_BAD_AGE = "2019" "2" "1520" "0000000100" "X4" "9" "0" "999" "40" "999" "9999999"
REC_SHORT = REC_OK[:30]


def test_fixed_width_slicing(spark):
    got = {r.line_no: r for r in survey.survey_fixed_width_frame(_lines(spark, [REC_OK, REC_BAD_AGE, REC_SHORT])).collect()}
    assert len(REC_OK) == 38
    assert (got[1].year, got[1].asecwt, got[1].age, got[1].educ, got[1].incwage) == (2019, 12345, 34, 111, 52000)
    assert got[2].age is None and got[2].sex == 9
    assert got[3].uhrsworkly is None and got[3].incwage is None and got[3].wkswork1 == 52


def test_decode_labels(spark):
    rec = survey.survey_fixed_width_frame(_lines(spark, [REC_OK, REC_BAD_AGE]))
    got = {r.line_no: r for r in survey.survey_decode_labels_frame(rec).collect()}
    assert (got[1].sex_label, got[1].labforce_label, got[1].gq_label) == ("Female", "Yes, in the labor force", "Households")
    assert got[2].sex_label is None and got[2].labforce_label is None and got[2].educ is None
    assert got[2].uhrsworkly is None and got[2].incwage is None


def test_weighted_median_wage(spark):
    # three workers in 2019 with weights 1, 1, 3: the median is the highest wage
    recs = []
    for wt, inc in ((1, 1000), (1, 2000), (3, 3000)):
        recs.append("2019" "1" "0001" f"{wt:010d}" "30" "1" "2" "100" "10" "001" f"{inc:07d}")
    recs.append("2020" "1" "0001" f"{1:010d}" "30" "1" "2" "100" "10" "001" f"{4500:07d}")
    rec = survey.survey_fixed_width_frame(_lines(spark, recs))
    got = {r.year: r for r in survey.survey_wage_growth_frame(rec, survey.survey_decode_labels_frame(rec)).collect()}
    assert got[2019].median_wage == 300.0 and got[2019].growth is None and got[2019].n_workers == 3
    assert got[2020].median_wage == 450.0 and abs(got[2020].growth - 0.5) < 1e-12


def test_numbered_lines(spark, tmp_path):
    p = tmp_path / "f.txt"
    p.write_text("\n".join(f"line {i}" for i in range(1, 1001)) + "\n")
    got = read_numbered_lines(spark, str(p)).collect()
    assert all(r.line == f"line {r.line_no}" for r in got) and len(got) == 1000


TAG = documents.MATHJAX_SCRIPT_PREFIX + '7/MathJax.js">x</script>'


def _nb(html):
    # a made-up notebook for the test
    return json.dumps({"cells": [{"cell_type": "code", "source": [TAG],
                                  "outputs": [{"data": {"text/html": html, "text/plain": TAG}}]}],
                       "metadata": {}})


def test_strip_only_html_outputs(spark):
    docs = spark.createDataFrame([
        (1, _nb("<p>a</p>" + TAG + " \n" + documents.MATHJAX_CONFIG_SCRIPT + "<p>b</p>")),
        (2, _nb(["<p>a</p>", TAG + "<i>x</i>", "no tag"])),
        (3, _nb("<p>clean</p>")),
    ], "doc_id long, doc string")
    got = {r.doc_id: r for r in documents.strip_scripts_frame(docs).collect()}
    d1 = json.loads(got[1].doc)
    assert d1["cells"][0]["outputs"][0]["data"]["text/html"] == "<p>a</p><p>b</p>" and got[1].modified
    assert d1["cells"][0]["source"] == [TAG] and d1["cells"][0]["outputs"][0]["data"]["text/plain"] == TAG
    d2 = json.loads(got[2].doc)
    assert d2["cells"][0]["outputs"][0]["data"]["text/html"] == ["<p>a</p>", "<i>x</i>", "no tag"]
    assert got[3].modified is False and got[3].doc == _nb("<p>clean</p>")


def test_content_signature_statuses(spark):
    old = spark.createDataFrame([(1, _nb("<p>a</p>")), (2, '{"b": 1, "a": 2}'), (3, _nb("x")), (4, _nb("y"))],
                                "doc_id long, doc string")
    new = spark.createDataFrame([(1, _nb(TAG + "<p>a</p>")), (2, '{ "a" : 2,\n "b" : 1 }'), (3, _nb("x2")),
                                 (5, _nb("z"))], "doc_id long, doc string")
    got = {r.doc_id: r for r in documents.content_signature_frame(old, new).collect()}
    assert {k: v.status for k, v in got.items()} == {1: "same", 2: "same", 3: "changed", 4: "removed", 5: "added"}
    assert got[4].signature is None and len(got[5].signature) == 64


def _escaped(text):
    return "".join(f"\\u{ord(c):04x}" for c in text)


def test_only_the_tags_go():
    # made-up documents, written in ways that a JSON writer would change
    quoted = json.dumps(TAG)[1:-1].replace("/", "\\/")
    frame = '{ "n":1.10, "big" : 1e400,\t"e":1e2, "cells" :[ {"outputs": [{"data" : {"text/html" :%s , "text/plain": "%s"}}, {"data": {"text/html": 3}}]}, {"cells": []} ]\n}'
    values = [(f'"\\u00e9 a{quoted}\\/b \\ud83d\\ude00"', '"\\u00e9 a\\/b \\ud83d\\ude00"'), (f'[ "{_escaped(TAG)}x",  "{quoted}{quoted}" ,"y" ]', '[ "x",  "" ,"y" ]')]
    for value, want in values:
        assert documents.strip_tags(frame % (value, quoted)) == (frame % (want, quoted), True)
        assert documents.strip_tags(frame % (want, quoted)) == (frame % (want, quoted), False)
    elsewhere = '{"cells": {"0": {"outputs": [{"data": {"text/html": "%s"}}]}}, "text/html": "%s"}' % (quoted, quoted)
    broken = '{"cells": [{"outputs": [{"data": {"text/html": "%s"' % quoted
    assert [documents.strip_tags(d) for d in (elsewhere, broken, "", f'"{quoted}"')] == [(d, False) for d in (elsewhere, broken, "", f'"{quoted}"')]


def test_signature_of_numbers_and_broken_documents(spark):
    tagged = _nb(TAG + "<p>a</p>")
    old = spark.createDataFrame([(1, _nb("<p>a</p>")[:-1] + ', "x": 1e2}'), (2, "{broken"), (3, "{broken"), (4, '{"x": 1e400}')], "doc_id long, doc string")
    new = spark.createDataFrame([(1, tagged[:-1] + ', "x": 1e2}'), (2, "{broken"), (3, "{broke"), (4, '{"x": 1e400}')], "doc_id long, doc string")
    got = {r.doc_id: r.status for r in documents.content_signature_frame(old, new).collect()}
    assert got == {1: "same", 2: "same", 3: "changed", 4: "same"}


def test_weighted_median_equals_sorting(spark):
    rng = random.Random(5)
    rows = [(g, rng.choice([1.0, 1.0001, 2.5, 7.0, 7.0]) * rng.choice([1, 1, 10]), rng.randint(1, 9)) for g in range(20) for _ in range(rng.randint(1, 40))]
    got = {r.g: r["median"] for r in survey.weighted_median(spark.createDataFrame(rows, "g int, v double, w bigint"), "g", "v", "w").collect()}
    for g in range(20):
        own, upto = sorted((v, w) for k, v, w in rows if k == g), 0
        for v, w in own:
            upto += w
            if 2 * upto >= sum(x for _, x in own):
                assert got[g] == v
                break
