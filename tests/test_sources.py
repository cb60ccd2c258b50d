"""Reading raw exports with the fixed schema, in UTF-8 and latin1."""

import os

from quillspark.sources import ingest as I
from quillspark.sources.tables import read_declarations_csv

HEADER = ("decl_id,team_id,team_name,service_name,subservice_name,crg,poc,publish_on,"
          "indicator_code,indicator_name,value,score,pr_risk_comments,user_comments,"
          "submitted_at,ingested_at\n")
# Made-up export rows: accented names, an empty quoted comment, a missing comment, a bad date.
ROWS = ('1,T00000001,Équipe Nord,Renal,,CRG,POC,01/04/2019,IND001,Ind,1,,"Délai, café",'
        '"",2019-05-01 10:00:00,2019-05-02 10:00:00\n'
        '2,T00000002,Team B,Renal,,CRG,POC,31/02/2019,IND001,Ind,0,0.5,,note,'
        '2019-05-01 10:00:00,2019-05-02 10:00:00\n')


def _write(scratch, name, encoding):
    path = os.path.join(scratch, name)
    with open(path, "w", encoding=encoding) as f:
        f.write(HEADER + ROWS)
    return path


def test_csv_in_utf8_and_latin1_reads_the_same(spark, scratch):
    utf8 = read_declarations_csv(spark, _write(scratch, "u.csv", "utf-8"), "UTF-8")
    latin = read_declarations_csv(spark, _write(scratch, "l.csv", "latin-1"), "ISO-8859-1")
    a = sorted(map(tuple, utf8.collect()), key=str)
    b = sorted(map(tuple, latin.collect()), key=str)
    assert a == b
    first = [r for r in a if r[0] == 1][0]
    assert first[2] == "Équipe Nord" and first[12] == "Délai, café"
    assert first[13] == "" and [r for r in a if r[0] == 2][0][12] is None


def test_ingest_splits_valid_and_quarantined(spark, scratch):
    raw = read_declarations_csv(spark, _write(scratch, "x.csv", "utf-8"))
    paths = I.run_ingest(spark, raw, os.path.join(scratch, "out"))
    clean = spark.read.parquet(paths["clean"]).collect()
    quarantine = spark.read.parquet(paths["quarantine"]).collect()
    assert [r.decl_id for r in clean] == [1]
    assert [(r.decl_id, r.reason) for r in quarantine] == [(2, "bad_date")]
    I.run_ingest(spark, raw, os.path.join(scratch, "out"))
    assert len(spark.read.parquet(paths["clean"]).collect()) == 1
