"""Test that incremental crawls parse only new files and match a full crawl. All files are synthetic."""

from pathlib import Path

from pyspark.sql import functions as F

from chartlake.sources.lake import Lake
from chartlake.stages.crawler import (
    crawl,
    read_crawled_files,
    register_crawled_tables,
    read_table_definitions,
)
from tests.support import (
    crash_on_reaching,
    data_files,
    get_final_plan,
    collect_sorted_rows,
    make_string_df,
)

FIRST_UPLOADS = [
    (
        "a_patients",
        "2023-01-02",
        "size,code,flag,later\n1,007,TRUE,\n 2 ,+5,false,NA\n",
    ),
    ("broken_patients", "2023-01-02", 'size\n"'),
    ("devices", "2023-01-03", "serial\n1\n"),
]
SECOND_UPLOADS = [
    (
        "b_patients",
        "2023-01-20",
        "SIZE,code,flag,later,it's `odd`.\n2.5,x,maybe,4,true\n",
    ),
    ("c_patients", "2023-02-01", "size,landed_month\n3,May\n"),
    ("bare_encounters", "2023-03-01", "id\n"),
]
EXPECTED_PATIENTS = [
    (1.0, "007", None, "TRUE", None, None, "2023-01"),
    (2.0, "+5", None, "false", None, None, "2023-01"),
    (2.5, "x", None, "maybe", 4, True, "2023-01"),
    (3.0, None, "May", None, None, None, "2023-02"),
]


def landed(spark, *files):
    df = make_string_df(spark, "file_key landed_at content", *files)
    return df.withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz"))


def test_incremental_crawl_parses_only_new_files_and_matches_full_crawl(
    spark, lake, tmp_path
):
    crawl(landed(spark, *FIRST_UPLOADS), lake)
    assert [dtype for _, dtype in spark.table("patients").dtypes] == [
        "bigint",
        "bigint",
        "boolean",
        "string",
        "string",
    ]
    files_before = data_files(Path(lake.root.path))

    # Give the already crawled files a sentinel column that would appear in the table if they were parsed again.
    crawled_uploads = [(key, day, "intruder\n1\n") for key, day, _ in FIRST_UPLOADS]
    incremental_tables = crawl(landed(spark, *crawled_uploads, *SECOND_UPLOADS), lake)
    assert (
        collect_sorted_rows(spark.sql("SELECT * FROM patients")) == EXPECTED_PATIENTS
        and spark.table("encounters").isEmpty()
    )
    assert files_before.items() <= data_files(Path(lake.root.path)).items()
    type_changes_df = read_table_definitions(lake).where(
        "crawl = 2 AND data_type != previous_type"
    )
    assert collect_sorted_rows(
        type_changes_df.select("name", "previous_type", "data_type")
    ) == [
        ("code", "bigint", "string"),
        ("flag", "boolean", "string"),
        ("later", "string", "bigint"),
        ("size", "bigint", "double"),
    ]
    rejected_df = (
        read_crawled_files(lake).dropna().select("crawl", "file_key", "problem")
    )
    assert collect_sorted_rows(rejected_df) == [
        (1, "broken_patients", "bad_record"),
        (1, "devices", "unknown_entity"),
    ]

    full_tables = crawl(
        landed(spark, *FIRST_UPLOADS, *SECOND_UPLOADS),
        Lake.open(spark, str(tmp_path / "full")),
    )
    rerun_tables = crawl(landed(spark, *SECOND_UPLOADS), lake)
    for tables in (full_tables, rerun_tables):
        assert [
            (table.rows.dtypes, collect_sorted_rows(table.rows)) for table in tables
        ] == [
            (table.rows.dtypes, collect_sorted_rows(table.rows))
            for table in incremental_tables
        ]


def test_catalog_registers_new_partitions_and_can_be_rebuilt_from_storage(spark, lake):
    for database in ("clinics", "rebuilt"):
        spark.sql(f"CREATE DATABASE {database}")
    crawl(landed(spark, *FIRST_UPLOADS), lake, "first", "clinics")
    with crash_on_reaching("catalog/crawls/"):
        crawl(landed(spark, *SECOND_UPLOADS), lake, "second", "clinics")
    assert spark.table("clinics.patients").count() == 2
    for _ in range(2):
        crawl(landed(spark, *SECOND_UPLOADS), lake, "second", "clinics")

    (cells_table,) = (
        table.name for table in spark.catalog.listTables("clinics", "patients_cells*")
    )
    assert [
        partition
        for (partition,) in collect_sorted_rows(
            spark.sql(f"SHOW PARTITIONS clinics.{cells_table}")
        )
    ] == [
        "landed_month=2023-01/crawl=1",
        "landed_month=2023-01/crawl=2",
        "landed_month=2023-02/crawl=2",
    ]
    february_df = spark.table("clinics.patients").where("landed_month_ = '2023-02'")
    assert "InMemoryFileIndex(1 paths)" in get_final_plan(february_df)
    new_session = spark.newSession()
    register_crawled_tables(Lake.open(new_session, lake.root.path), "rebuilt")
    assert (
        collect_sorted_rows(new_session.table("rebuilt.patients"))
        == collect_sorted_rows(new_session.table("clinics.patients"))
        == EXPECTED_PATIENTS
    )
