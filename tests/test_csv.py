"""Header CSV round trip of awkward review text."""

from reviewlens import schemas
from reviewlens.session import scratch_path
from reviewlens.sources.csv import read_csv, write_csv

# Made-up review rows for the test: quotes, commas, CR/LF, tabs, padding,
# emoji, Turkish dotted I, Greek final sigma, and words that look like nulls.
ROWS = [
    ('He said "great", then left\r\nsecond line\n', 5, "2024-01-01", "KCB", "Google Play"),
    ("", 1, "2024-01-02", "KCB", "Google Play"),
    ("   ", 2, "2024-01-03", "BOM", "Google Play"),
    ("\tN/A ", 3, "2024-01-04", "BOM", "Google Play"),
    ("None", 4, "2024-01-05", "ORV", "Google Play"),
    ("nan", 4, "2024-01-05", "ORV", "Google Play"),
    ("😀 İstanbul ΟΔΟΣ\r", 1, "2024-01-06", "ORV", "Google Play"),
    ("\r", 1, "2024-01-06", "ORV", "Google Play"),
    ('a\\"b\\', 2, "2024-01-07", "ORV", "Google Play"),
    ("café café ｆｕｌｌ", 3, "2024-01-08", "ORV", "Google Play"),
]


def test_round_trip_keeps_text_and_nulls_empty_review(spark):
    df = spark.createDataFrame(ROWS * 3, schemas.CLEAN_REVIEWS).repartition(3)
    path = scratch_path(spark, "test-csv")
    write_csv(df, path)
    back = read_csv(spark, path, schemas.CLEAN_REVIEWS)
    expected = sorted(((None if r[0] == "" else r[0],) + r[1:] for r in ROWS * 3), key=repr)
    assert sorted((tuple(r) for r in back.collect()), key=repr) == expected


def test_clean_job_writes_table_csv_and_missing_share(spark, tmp_path):
    import os

    from reviewlens.plans import collect
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    from reviewlens.plans.common import clean_table
    from reviewlens.sources.published import current_version
    first = collect.run_clean_job(spark, root, str(tmp_path / "out"))
    out = collect.run_clean_job(spark, root, str(tmp_path / "out"))
    assert first["csv"] != out["csv"] and out["csv"].startswith(current_version(spark, str(tmp_path / "out")))
    rows = out["clean"].count()
    assert rows == first["clean"].count() == clean_table(spark, root).count()
    assert out["missing"] == collect.feed_missing_cells(spark, root).first().asDict()
    assert read_csv(spark, out["csv"], schemas.CLEAN_REVIEWS).count() == rows
