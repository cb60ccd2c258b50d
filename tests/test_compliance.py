"""Compliance operators on small made-up labelled comments."""

from quillspark.operators import compliance as P


def _labelled(spark, n_compliant, n_not):
    rows = [(i, "compliant") for i in range(n_compliant)] + \
        [(1000 + i, "not compliant") for i in range(n_not)]
    return spark.createDataFrame(rows, "doc_id long, compliance string")


def test_confusion_matrix_has_all_four_cells(spark):
    classified = spark.createDataFrame(
        [(1, "compliant", "compliant"), (2, "compliant", "compliant"), (3, "not compliant", "compliant")],
        "doc_id long, truth string, prediction string")
    got = {(r.truth, r.prediction): r.n for r in P.confusion_matrix(classified).collect()}
    assert got == {("compliant", "compliant"): 2, ("compliant", "not compliant"): 0,
                   ("not compliant", "compliant"): 1, ("not compliant", "not compliant"): 0}


def test_stratified_split_takes_three_quarters_of_each_class(spark):
    labelled = _labelled(spark, 41, 9)
    split = P.stratified_split(labelled)
    counts = {(r.compliance, r.split): r["count"]
              for r in split.groupBy("compliance", "split").count().collect()}
    assert counts[("compliant", "train")] == 31          # ceil(0.75 * 41)
    assert counts[("not compliant", "train")] == 7       # ceil(0.75 * 9)
    again = {r.doc_id: r.split for r in P.stratified_split(labelled.repartition(5)).collect()}
    assert again == {r.doc_id: r.split for r in split.collect()}


def test_score_by_join_drops_documents_without_known_words(spark):
    words = spark.createDataFrame([(1, "late", 2), (1, "met", 1), (2, "other", 1)],
                                  "doc_id long, word string, n long")
    coefs = spark.createDataFrame([("late", -1.0), ("met", 0.5), ("(Intercept)", 0.25)],
                                  "term string, estimate double")
    got = {r.doc_id: r.probability for r in P.score_by_join(words, coefs).collect()}
    import math
    assert set(got) == {1}
    assert abs(got[1] - 1 / (1 + math.exp(-(0.25 - 2.0 + 0.5)))) < 1e-12
