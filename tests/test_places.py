"""Place mentions on made-up comments."""

from quillspark.operators.places import place_mentions


def mentions(spark, names, *comments):
    clean = spark.createDataFrame(list(enumerate(comments)), "doc_id long, comment string")
    places = spark.createDataFrame([(n,) for n in names], "name string")
    return {r.place: (r.n_mentions, r.n_documents) for r in place_mentions(clean, places).collect()}


def test_longest_name_wins_and_mentions_do_not_overlap(spark):
    names = ["Fenwick", "Upper Fenwick Green", "Green Lane", "Stoke-on-Trent", "FENWICK", "Selby", None, "!"]
    got = mentions(spark, names, "Upper Fenwick Green Lane, then Fenwick and fenwick", "Fenwick; stoke on trent",
                   "upper fenwick", "Green lane green lane", "Selbys", "", None)
    assert got == {"upper fenwick green": (1, 1), "fenwick": (4, 3), "stoke on trent": (1, 1), "green lane": (2, 1)}


def test_without_names_or_comments(spark):
    assert mentions(spark, [None], "Selby") == {} and mentions(spark, ["Selby"], None) == {}
