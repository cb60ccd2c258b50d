import corpus_pipeline as pipeline
import numpy as np

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, n):
    rng = np.random.default_rng(seed)
    lexicon = ["".join(np.random.default_rng(i).choice(list("aeionrst"), 2 + i % 7)) for i in range(900)]
    return rng.choice(lexicon, n).tolist()


def test_each_stage_acts_on_its_input(spark):
    passage = prose(999, 60)
    texts = {i: prose(i, 150) for i in range(60)}
    texts[50] = texts[4][:-1] + ["changed"]
    texts[51], texts[52] = texts[51] + passage, passage + texts[52]
    rows = [(i, " ".join(t), "en", f"s{i % 3}", 0) for i, t in texts.items()]
    # Made-up rows that the stages must survive, or drop.
    rows += [rows[7], (70, None, None, None, None), (71, "too short", "en", "s0", 9), (72, "a b " * 90, "en", "s0", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)

    good = pipeline.keep_good_documents(spark, docs, "")
    assert good.columns == docs.columns
    assert sorted(r.doc_id for r in good.collect()) == sorted([*texts, 7])
    single = pipeline.drop_near_duplicates(spark, good, "")
    assert sorted(r.doc_id for r in single.collect()) == [i for i in texts if i != 50]
    cut = {r.doc_id: r for r in pipeline.cut_repeated_passages(spark, single, "").collect()}
    assert cut[51].text == " ".join(prose(51, 150)) and cut[52].text == " ".join(prose(52, 150))
    assert cut[3].text == rows[3][1] and cut[3].n_chars == len(rows[3][1])
    mixed = pipeline.mix_by_source(spark, single, "").collect()
    copies = [sum(r.source == f"s{i}" for r in mixed) for i in range(3)]
    assert copies[0] > copies[1] > copies[2] and mixed[0].__fields__ == docs.columns


def test_further_columns_go_through(spark):
    names = ["size", "copies", "kept", "n_words", "n_removed", "_note", "_kept", "_text_key", "component_id"]
    rows = [(i, " ".join(prose(i, 80)), "en", "s", 0, *[f"{n} {i}" for n in names]) for i in range(8)]
    docs = spark.createDataFrame(rows, SCHEMA + "".join(f", {n} string" for n in names))
    for _, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == [*[c.split()[0] for c in SCHEMA.split(", ")], *names]
    found = docs.collect()
    assert found and all(r[n] == f"{n} {r.doc_id}" for r in found for n in names)
    assert pipeline.STAGES[-1][1](spark, docs, "").count() == len(found)


def test_run_on_tables(spark, small_dir):
    packed = pipeline.run(spark, small_dir)
    held = packed.groupBy("sequence_id").sum("length").toPandas()["sum(length)"]
    assert held.max() <= 1024 and held.mean() > 900
    assert packed.count() > 100


def test_run_on_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert docs.count() == 0
