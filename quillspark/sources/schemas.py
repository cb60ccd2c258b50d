"""Fixed schemas of the input tables. Files are always read with these, never inferred."""

from pyspark.sql import types as T

DECLARATIONS = T.StructType([
    T.StructField("decl_id", T.LongType()),
    T.StructField("team_id", T.StringType()),
    T.StructField("team_name", T.StringType()),
    T.StructField("service_name", T.StringType()),
    T.StructField("subservice_name", T.StringType()),
    T.StructField("crg", T.StringType()),
    T.StructField("poc", T.StringType()),
    T.StructField("publish_on", T.StringType()),
    T.StructField("indicator_code", T.StringType()),
    T.StructField("indicator_name", T.StringType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("pr_risk_comments", T.StringType()),
    T.StructField("user_comments", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

STOP_WORDS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("list_name", T.StringType()),
])

BOILERPLATE = T.StructType([
    T.StructField("pattern_id", T.IntegerType()),
    T.StructField("list_name", T.StringType()),
    T.StructField("pattern", T.StringType()),
])

PLACE_NAMES = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("population", T.LongType()),
])

TOPIC_NAMES = T.StructType([
    T.StructField("model_k", T.IntegerType()),
    T.StructField("topic", T.IntegerType()),
    T.StructField("topic_name", T.StringType()),
    T.StructField("topic_description", T.StringType()),
    T.StructField("topic_group", T.StringType()),
])

LEXICON = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("word_class", T.StringType()),
    T.StructField("polarity", T.IntegerType()),
])

EMBEDDINGS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])

BY_NAME = {
    "declarations": DECLARATIONS,
    "stop_words": STOP_WORDS,
    "boilerplate": BOILERPLATE,
    "place_names": PLACE_NAMES,
    "topic_names": TOPIC_NAMES,
    "lexicon": LEXICON,
    "embeddings": EMBEDDINGS,
}
