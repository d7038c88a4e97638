import importlib
import random

import pytest

from quarry.llm import forest, mixing, near_duplicates, quality

corpus_pipeline = importlib.import_module("corpus_pipeline")


def prose(rng: random.Random, words: int) -> str:
    syllables = ["ka", "lo", "min", "tes", "ru", "vai", "no", "pel"]
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)).capitalize() + "."


def test_pipeline_over_a_small_corpus(spark, tmp_path):
    # texts and addresses are made up for this test
    rng = random.Random(8)
    good = [prose(rng, rng.randint(60, 120)) for _ in range(160)]
    bad = [" ".join([prose(rng, 2)] * 40) for _ in range(60)]
    texts = good + bad + [good[0], good[1] + " mail ann.lee@mail.example.com", None, ""]
    rows = [(k, t, "en", "abc"[k % 3] if k % 7 else None, len(t or ""), "kept", 5) for k, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, text_hash string, features int"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(k, int(k < len(good))) for k in range(0, len(good) + len(bad), 2)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        kept[name] = [r.doc_id for r in docs.collect()]
        if name != "tokens":
            assert docs.columns == [c.split()[0] for c in schema.split(", ")]
            assert {(r.text_hash, r.features) for r in docs.collect()} == {("kept", 5)}
        if name == "personal data":
            assert not docs.where("text like '%ann.lee%' or n_chars != length(text)").count()
    assert set(range(len(good))) - set(kept["quality"]) == set() and not set(kept["quality"]) & set(range(160, 220))
    assert set(kept["near copies"]) >= set(range(160)) and not {220, 221} & set(kept["near copies"])
    assert len(kept["near copies"]) == len(set(kept["near copies"])) and set(kept["tokens"]) <= set(range(160))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(kept["tokens"])


def test_columns_with_clashing_names_stay(spark):
    df = spark.createDataFrame([(1, "a b c", "x", 7), (2, "a b c", "x", 7), (3, "d", "y", 8)], "doc_id long, text string, text_hash string, features int")
    assert sorted(map(tuple, near_duplicates.without_near_duplicates(df).collect())) == [(1, "a b c", "x", 7), (3, "d", "y", 8)]
    found = quality.described(df, keep=True, into="own")
    assert found.columns == ["text", "doc_id", "text_hash", "features", "own"] and {r.features for r in found.collect()} == {7, 8}


def test_repeated_rows_get_all_their_copies(spark):
    rows = [(1, "one two three", "a")] * 300 + [(k, "four five six " * 4, "b") for k in range(10, 40)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(7)
    planned = {r[0]: r[1] for r in mixing.mix_sources(df).groupBy("source").agg({"copies": "sum"}).collect()}
    held = {r[0]: r[1] for r in mixing.mixed_documents(df).groupBy("source").count().collect()}
    assert held == {k: n for k, n in planned.items() if n}


def test_targets_of_overlapping_sources_are_what_the_mix_takes(spark):
    rows = [(k, "w " * 20, ["a", "b"] if k % 3 else ["a"]) for k in range(300)] + [(1_000 + k, "w " * 20, ["b"]) for k in range(100)]
    mix = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source array<string>"), weights=(1, 1))
    targets = {r.source[0]: r.target for r in mix.collect()}
    assert sum(targets.values()) == pytest.approx(400 * 20)
    assert mix.selectExpr("sum(size * copies)").first()[0] == pytest.approx(400 * 20, rel=0.02)


def test_vectors_of_different_lengths_raise(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0]), (100, [3.0, 4.0, 5.0, 6.0])], "vec_id long, embedding array<double>")
    column = df.coalesce(1).toArrow().column("embedding")
    with pytest.raises(ValueError, match="different lengths"):
        forest.matrix(column)
