"""Every corpus operator on tables with clashing column names, rows without an id, and no rows at all.

All texts are invented for these tests.
"""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roadops.llm import (
    decontamination, language_id, line_dedup, mixing, near_copies, near_duplicates, quality, repeated_bytes,
    repeated_passages, url_filter,
)

# Names that the operators use for columns of their own, and one in another case.
CLASHING = ("row_a", "row_b", "gone", "_lines", "spans", "_of", "_slot", "_own", "class", "links", "address", "best", "_seen",
            "node", "root", "doc", "hash", "item", "found", "lang_pred", "N_LINES", "with.dot")
COLUMNS = "doc_id long, text string, lang string, source string, url string"


def table(spark, rows):
    frame = spark.createDataFrame(rows, COLUMNS)
    return frame.select("*", *[F.lit(7).alias(name) for name in CLASHING])


def items(spark):
    return spark.createDataFrame([(1, QUESTION)], "item_id long, text string")


QUESTION = "A baker sells 12 loaves in Madrid and 30 rolls in Lisbon so how many pieces does the baker sell each day"
OPERATORS = {
    "bytes": lambda s, d: repeated_bytes.drop_repeated_bytes(d),
    "lines": lambda s, d: line_dedup.drop_shared_lines(d),
    "mix": lambda s, d: mixing.mix_sources(d, mixing.rotating_weights(d)),
    "near duplicates": lambda s, d: near_duplicates.near_duplicates(d),
    "urls": lambda s, d: url_filter.filter_urls(d, s.createDataFrame([("allow", "org", "/")], "verdict string, host string, path string")),
    "passages": lambda s, d: repeated_passages.drop_repeated_passages(d),
    "language": lambda s, d: language_id.identify_language(d, language_id.language_samples(d)),
    "quality": lambda s, d: quality.judge_quality(d),
    "near copies": lambda s, d: near_copies.near_copies(d),
    "benchmark": lambda s, d: decontamination.drop_leaks(d, items(s)),
}


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.set("spark.sql.ansi.enabled", before)


@pytest.mark.parametrize("name", OPERATORS)
def test_any_table(spark, ansi, name):
    rows = [(1, "one line\nand another", "en", "a", "http://x.org/"), (None, "no id here", None, None, None), (None, None, None, None, ""),
            (2, "", "es", "b", "x"), (2, "", "es", "b", "x")]
    out = OPERATORS[name](spark, table(spark, rows))
    got = out.collect()
    assert len(got) == len(rows)
    if name != "quality":
        made = {"N_LINES", "lang_pred"} & {"lines": {"N_LINES"}, "language": {"lang_pred"}}.get(name, set())
        assert set(CLASHING) - made <= set(out.columns)
        assert all(r[c] == 7 for r in got for c in set(CLASHING) - made)
    if name == "lines":
        assert sorted((r["n_lines"], r["n_dropped"]) for r in got) == [(1, 0)] * 4 + [(2, 0)]
    assert OPERATORS[name](spark, table(spark, [])).count() == 0


def test_groups_without_an_id_keep_one(spark):
    rng = random.Random(2)
    texts = [" ".join(f"w{rng.randint(0, 500)}" for _ in range(60)) for _ in range(4)]
    rows = [(None, t, None, None, None) for t in texts[:3] for _ in range(2)] + [
        (None, texts[0] + " end", None, None, None), (5, texts[3], None, None, None), (None, texts[3], None, None, None)]
    got = near_duplicates.keep_one(table(spark, rows)).collect()
    assert len(got) == 4 and {r["text"].removesuffix(" end") for r in got} == set(texts)
    assert [r["doc_id"] for r in got if r["text"] == texts[3]] == [5]


def test_benchmark_items_go_without_an_id(spark):
    docs = table(spark, [(None, QUESTION, None, None, None), (3, "see: " + QUESTION, None, None, None), (None, "else", None, None, None)])
    assert [r["text"] for r in decontamination.drop_leaks(docs, items(spark)).collect()] == ["else"]


def test_stages_pass_on_an_empty_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, small_dir)
        assert out.count() == 0, name
        assert set(docs.columns) <= set(out.columns)
