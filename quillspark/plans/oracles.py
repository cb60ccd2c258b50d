"""Reference SQL (DuckDB dialect) for the queries whose result plain SQL can state.

Each constant computes the same rows as the query of the same name, over the tables registered
as views under their own names; tests compare the Spark result with it.
"""

from __future__ import annotations

# A publication date: day/month/4-digit year, 1-2 digit day and month, a real calendar date.
_PUBLISH_DATE = ("CASE WHEN regexp_matches(publish_on, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') "
                 "THEN try_strptime(publish_on, '%d/%m/%Y')::DATE END")

# Word count of a comment: pieces split at single spaces after dropping one trailing space.
_WORD_COUNT = ("CASE WHEN regexp_replace(pr_risk_comments, ' \\z', '') = '' THEN 0 ELSE "
               "len(string_split(regexp_replace(pr_risk_comments, ' \\z', ''), ' ')) END")

DISTINCT_COMMENTS = """
SELECT min(decl_id) AS doc_id, service_name, team_id, publish_on, pr_risk_comments
FROM declarations
WHERE service_name IS NOT NULL AND team_id IS NOT NULL AND publish_on IS NOT NULL
  AND pr_risk_comments IS NOT NULL
GROUP BY service_name, team_id, publish_on, pr_risk_comments
"""

INGESTED_DECLARATIONS = f"""
SELECT DISTINCT decl_id, team_id, team_name, service_name, subservice_name, crg, poc,
       {_PUBLISH_DATE} AS publish_date, indicator_code, indicator_name, value, score,
       pr_risk_comments, user_comments, submitted_at, ingested_at
FROM declarations
WHERE decl_id IS NOT NULL AND team_id IS NOT NULL AND service_name IS NOT NULL
  AND indicator_code IS NOT NULL AND publish_on IS NOT NULL AND {_PUBLISH_DATE} IS NOT NULL
"""

INVALID_DECLARATIONS = f"""
SELECT DISTINCT decl_id, team_id, publish_on,
       CASE WHEN decl_id IS NULL OR team_id IS NULL OR service_name IS NULL
                 OR indicator_code IS NULL THEN 'missing_key'
            WHEN publish_on IS NULL THEN 'missing_date'
            ELSE 'bad_date' END AS reason
FROM declarations
WHERE decl_id IS NULL OR team_id IS NULL OR service_name IS NULL OR indicator_code IS NULL
   OR publish_on IS NULL OR {_PUBLISH_DATE} IS NULL
"""

CURRENT_ANSWERS = f"""
WITH valid AS ({INGESTED_DECLARATIONS}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY team_id, publish_date, indicator_code
                               ORDER BY submitted_at DESC, decl_id DESC) AS r
  FROM valid)
SELECT team_id, publish_date, indicator_code, decl_id, service_name, subservice_name, crg, poc,
       team_name, indicator_name, value, score, pr_risk_comments, user_comments, submitted_at
FROM ranked WHERE r = 1
"""

SERVICE_LABELS = """
SELECT DISTINCT service_name, subservice_name,
       concat_ws(' ', service_name, subservice_name) AS service
FROM declarations
"""

DOC_KEY_FANOUT = """
WITH pairs AS (
  SELECT team_id || ' ' || publish_on AS doc_key, service_name, pr_risk_comments, count(*) AS n
  FROM declarations
  WHERE team_id IS NOT NULL AND publish_on IS NOT NULL AND pr_risk_comments IS NOT NULL
  GROUP BY ALL)
SELECT doc_key, count(DISTINCT pr_risk_comments) AS n_comments,
       count(DISTINCT service_name) AS n_services, sum(n) AS n_rows
FROM pairs GROUP BY doc_key HAVING count(*) > 1
"""

COMMENTS_PER_YEAR = f"""
SELECT year({_PUBLISH_DATE}) AS year, count(*) AS n_documents, count(DISTINCT team_id) AS n_teams
FROM (SELECT DISTINCT team_id, publish_on, pr_risk_comments FROM declarations
      WHERE team_id IS NOT NULL AND publish_on IS NOT NULL AND pr_risk_comments IS NOT NULL)
GROUP BY 1
"""

WORD_COUNT_DISTRIBUTION = f"""
SELECT {_WORD_COUNT} AS word_count, count(*) AS n_documents
FROM ({DISTINCT_COMMENTS}) GROUP BY 1
"""

CANCER_PROGRAMME_PROFILE = f"""
SELECT year({_PUBLISH_DATE}) AS year,
       count(DISTINCT (team_id, publish_on, pr_risk_comments)) AS n_documents,
       count(DISTINCT team_id) AS n_teams, count(DISTINCT service_name) AS n_services
FROM declarations
WHERE poc = 'Cancer' AND team_id IS NOT NULL AND publish_on IS NOT NULL
  AND pr_risk_comments IS NOT NULL
GROUP BY 1
"""

SERVICE_HIERARCHY = """
SELECT poc, crg, service_name, count(DISTINCT team_id) AS n_teams
FROM declarations
WHERE poc IS NOT NULL AND crg IS NOT NULL AND service_name IS NOT NULL
GROUP BY ALL
"""

CLEAN_RISK_COMMENTS = f"""
SELECT doc_id, service_name, team_id, publish_on, pr_risk_comments AS comment,
       {_WORD_COUNT} AS word_count
FROM ({DISTINCT_COMMENTS}) d
WHERE {_WORD_COUNT} > 3
  AND NOT EXISTS (SELECT 1 FROM boilerplate b
                  WHERE b.list_name = 'short' AND regexp_matches(d.pr_risk_comments, b.pattern))
"""

CORPUS_TOKEN_COUNTS = f"""
WITH docs AS (SELECT doc_id, unnest(regexp_extract_all(lower(comment), '\\p{{L}}+')) AS word
              FROM ({CLEAN_RISK_COMMENTS})),
per_doc AS (SELECT doc_id, word, count(*) AS n FROM docs GROUP BY ALL)
SELECT word, sum(n) AS n, count(*) AS n_docs FROM per_doc GROUP BY word
"""

# Stop words of every list but 'keep', trimmed and lower-cased.
_STOP_SET = "SELECT DISTINCT lower(trim(word)) AS word FROM stop_words WHERE list_name <> 'keep'"

WORDS_WITHOUT_STOP_WORDS = f"""
WITH toks AS (SELECT doc_id, unnest(regexp_extract_all(lower(comment), '\\p{{L}}+')) AS word
              FROM ({CLEAN_RISK_COMMENTS}))
SELECT doc_id, word, count(*) AS n
FROM toks WHERE word NOT IN ({_STOP_SET})
GROUP BY doc_id, word
"""

FREQUENT_WORDS_AS_STOP_WORDS = f"""
WITH totals AS (SELECT word, sum(n) AS n FROM ({WORDS_WITHOUT_STOP_WORDS}) GROUP BY word),
ranked AS (SELECT word, n, rank() OVER (ORDER BY n DESC) AS rank FROM totals)
SELECT word, n, CAST(rank AS INTEGER) AS rank FROM ranked
WHERE rank <= 10
  AND word NOT IN (SELECT DISTINCT lower(trim(word)) FROM stop_words WHERE list_name = 'keep')
"""

LABELLED_COMMENTS = """
SELECT min(decl_id) AS doc_id, team_id, publish_on, indicator_code, indicator_name,
       user_comments AS text, value,
       CASE WHEN value = 1 THEN 'compliant' ELSE 'not compliant' END AS compliance
FROM declarations
WHERE user_comments IS NOT NULL AND value IS NOT NULL
GROUP BY team_id, publish_on, indicator_code, indicator_name, user_comments, value
"""

HASH_TRAIN_TEST = f"""
SELECT doc_id, CASE WHEN substr(md5('42:' || doc_id::VARCHAR), 1, 2) < 'c0'
                    THEN 'train' ELSE 'test' END AS split
FROM ({LABELLED_COMMENTS})
"""

COMMENT_SAMPLE = f"""
SELECT doc_id, team_id, publish_on, comment
FROM ({CLEAN_RISK_COMMENTS})
ORDER BY md5('1234:' || doc_id::VARCHAR) LIMIT 20
"""


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL."""
    return {
        "ingest_declarations": INGESTED_DECLARATIONS,
        "invalid_declarations": INVALID_DECLARATIONS,
        "upsert_declarations": CURRENT_ANSWERS,
        "service_key": SERVICE_LABELS,
        "doc_key_dups": DOC_KEY_FANOUT,
        "comments_per_year": COMMENTS_PER_YEAR,
        "distinct_comments": DISTINCT_COMMENTS,
        "word_count_buckets": WORD_COUNT_DISTRIBUTION,
        "poc_profile": CANCER_PROGRAMME_PROFILE,
        "dimension_hierarchy": SERVICE_HIERARCHY,
        "risk_comments": CLEAN_RISK_COMMENTS,
        "token_counts": CORPUS_TOKEN_COUNTS,
        "tokens_no_stop": WORDS_WITHOUT_STOP_WORDS,
        "frequent_word_stop": FREQUENT_WORDS_AS_STOP_WORDS,
        "labelled_comments": LABELLED_COMMENTS,
        "hash_split": HASH_TRAIN_TEST,
        "comment_sample": COMMENT_SAMPLE,
    }
