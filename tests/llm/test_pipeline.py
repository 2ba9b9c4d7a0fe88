"""Every stage of the corpus pipeline on odd rows.  All texts are made up for the tests."""

from collections import Counter

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
GOOD = "The committee met in the town hall and agreed on a plan for the new bridge over the river. "
BAD = "click here buy now $$$ free free win win >>> "


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    texts = [(i, f"{GOOD if i % 2 else BAD} {i} " * 3, "en", "web", None) for i in range(80)]
    labels = [(i, i % 2, 0) for i in range(80)]
    item = " ".join(f"question{i}" for i in range(20))
    for name, rows, schema in (("documents", texts, SCHEMA), ("labels", labels, "doc_id long, quality int, toxic int"),
                               ("benchmark", [("a", item), ("b", None), ("c", "")], "item_id string, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def rows_of(*rows):
    return [(i, text, "en", source, None) for i, text, source in rows]


def kept(spark, stage, folder, rows):
    result = stage(spark, spark.createDataFrame(rows, SCHEMA), folder)
    assert result.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
    return Counter(tuple(r)[:5] for r in result.collect())


@pytest.mark.parametrize("stage", [s for _, s in pipeline.STAGES])
def test_stages_of_an_empty_table(spark, folder, stage):
    assert not kept(spark, stage, folder, [])


def test_quality_keeps_good_texts(spark, folder):
    labelled = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    more = rows_of((100, GOOD * 4, None), (100, GOOD * 4, None), (None, GOOD * 5, "x"), (101, BAD * 4, None))
    got = kept(spark, pipeline.keep_good_quality, folder, labelled + more + rows_of((102, None, None), (103, "", None)))
    assert all(got[r] == Counter(more)[r] for r in more[:3]) and got[more[3]] == 0
    assert sum(n for r, n in got.items() if r[0] is not None and r[0] < 80) == 40
    assert got[rows_of((102, None, None))[0]] == got[rows_of((103, "", None))[0]]


def test_one_of_near_duplicates_stays(spark, folder):
    text = " ".join(f"w{i * i % 997}" for i in range(600))
    near, other = text + " end", " ".join(f"v{i * i % 991}" for i in range(600))
    rows = rows_of((1, text, "a"), (2, near, "a"), (2, other, "a"), (2, other, "a"), (None, text, "a"),
                   (None, other[:2000], None), (None, other[:2000], None), (7, None, "a"), (8, "", "a"), (9, " ", None))
    got = kept(spark, pipeline.keep_one_of_near_duplicates, folder, rows)
    assert got == Counter([rows[0], rows[2], rows[5], rows[7]])


def test_benchmark_passages_go(spark, folder):
    item = " ".join(f"question{i}" for i in range(20))
    rows = rows_of((1, f"Before. {item.upper()}", "a"), (2, GOOD, "a"), (2, GOOD, "a"), (None, "", "a"), (4, None, None))
    assert kept(spark, pipeline.leave_out_benchmarks, folder, rows) == Counter(rows[1:])


def test_mixture_never_repeats_beyond_the_limit(spark, folder):
    small = rows_of(*((i, "one two three", "b") for i in range(5)), (5, "", "b"), (6, None, "b"), (None, "", "b"))
    large = rows_of(*((i, "word " * 30, "a") for i in range(100, 160)), (100, "word " * 30, "a"), (200, "four words in all", None))
    got = kept(spark, pipeline.mix, folder, small + large)
    assert set(got) <= set(small + large) and all(got[r] == 3 for r in small[:5])
    assert all(n <= 3 * (small + large).count(r) for r, n in got.items())


def test_shards_hold_every_row_once(spark, folder):
    rows = rows_of(*((i % 30, f"text {i % 30}", "ab"[i % 2]) for i in range(40)), (None, None, None), (None, "", None))
    assert kept(spark, pipeline.shard, folder, rows) == Counter(rows)


def test_whole_pipeline(spark, folder):
    result = pipeline.run(spark, folder)
    assert {"shard", "slot"} <= set(result.columns) and result.count() > 0
