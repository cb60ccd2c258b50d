"""Loading a folder of exports: every file is accounted for, and only new files are read."""

from quillspark.sources.folder import load_folder, loaded_declarations, refused_records
from quillspark.sources.schemas import DECLARATIONS


def record(decl_id, service="S", publish_on="01/04/2019"):
    return f'{decl_id},T1,Team é,{service},NA,C,P,{publish_on},IND1,,1,,"a\nb",,2019-03-14T09:26:53.5Z,2019-03-15T00:00:00Z'


def write(folder, name, encoding, *records):
    folder.mkdir(exist_ok=True)
    (folder / name).write_bytes("\r\n".join([",".join(DECLARATIONS.names), *records, ""]).encode(encoding))


def test_accounts_for_every_file(spark, tmp_path):
    folder, out = tmp_path / "files", str(tmp_path / "out")
    # Made-up records: copies within and between files, a missing service, a day that does not exist.
    write(folder, "10_latin1.csv", "latin-1", record(1), record(2), "", record(3, "NA"), record(3, "NA"))
    write(folder, "9_UTF-8.csv", "utf-8", record(2), record(2), record(4, publish_on="31/02/2019"), record(5))
    write(folder, "11_UTF-8.csv", "utf-8")
    first = {(9, "UTF-8", 4, 1, 1, 2), (10, "latin1", 4, 2, 1, 1), (11, "UTF-8", 0, 0, 0, 0)}
    assert {tuple(r) for r in load_folder(spark, str(folder), out).collect()} == first
    assert {tuple(r) for r in load_folder(spark, str(folder), out).collect()} == first
    write(folder, "1_UTF-8.csv", "utf-8", record(5), record(6), record(7, publish_on="NA"))
    later = load_folder(spark, str(folder), out).collect()
    assert {tuple(r) for r in later} == first | {(1, "UTF-8", 3, 1, 1, 1)}
    clean = loaded_declarations(spark, out).collect()
    assert sorted(r.decl_id for r in clean) == [1, 2, 5, 6] and {r.team_name for r in clean} == {"Team é"}
    assert sorted((r.file_id, r.decl_id, r.reason) for r in refused_records(spark, out).collect()) == [
        (1, 7, "missing_date"), (9, 4, "bad_date"), (10, 3, "missing_key"), (10, 3, "missing_key")]
