"""CSV files read back exactly."""

from stratum.plans.intake import import_contact_csv
from stratum.sources import scan_csv


def test_csv_fields_come_back_as_written(spark, tmp_dir):
    # Made-up records for the test.
    lines = ["id,text", '1,"say ""hi"", you"', '2,""', "3,", '4," a\\b,\r\nc "', '5,"x",7', '6', '7,plain "text"', '8,"\\"', "9,last"]
    with open(f"{tmp_dir}/one.csv", "w", encoding="utf-8", newline="") as file:
        file.write("\n".join(lines) + "\n")
    rows = {r.id: (r.text, r._damaged) for r in scan_csv(spark, tmp_dir, ["id", "text"]).collect()}
    good = {"1": 'say "hi", you', "2": "", "3": None, "4": " a\\b,\nc ", "7": 'plain "text"', "8": "\\", "9": "last"}
    assert {i: text for i, (text, damaged) in rows.items() if damaged is None} == good
    assert {i: damaged for i, (_, damaged) in rows.items() if damaged} == {"5": '5,"x",7', "6": "6"}


def test_damaged_contacts_are_kept_apart(spark, tmp_dir):
    # Made-up contact posts for the test.
    head = "submission_id,full_name,email,mobile,message,submitted_at"
    with open(f"{tmp_dir}/leads.csv", "w", encoding="utf-8") as file:
        file.write(f'{head}\n1,"Ann ""A""","a@b.co",,"hi, there",2025-01-01 10:00:00\n2,"Bob","b@c.de",,"hi"\n3,"","c@d.ee",,"hi",2025-01-01 10:00:00\n')
    told = {r.submission_id: (r.status, r.reason, r.full_name) for r in import_contact_csv(spark, f"{tmp_dir}/leads.csv", f"{tmp_dir}/wh").collect()}
    assert told == {1: ("accepted", None, 'Ann "A"'), 2: ("malformed", None, None), 3: ("rejected", "Full Name is required", "")}
    assert [r.full_name for r in spark.read.parquet(f"{tmp_dir}/wh/contacts").collect()] == ['Ann "A"']
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_dir}/wh/contact_damaged").collect()] == [(2, '2,"Bob","b@c.de",,"hi"')]
