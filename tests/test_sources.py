from datetime import date, datetime, timedelta
from decimal import Decimal
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyhouse.operators.changes import DELETED, VERSION, to_base_images
from tallyhouse.sources import files, generators
from tallyhouse.sources.datasets import read_table
from tallyhouse.sources.keyed import KeyedTable
from tallyhouse.sources.literals import from_rows, generate_series
from tallyhouse.sources.schemas import SchemaMismatchError
from tallyhouse.sources.versioned import VersionedTable
from tests.comparing import sort_rows, get_physical_plan, collect_sorted_rows
from tests.tables import make_failing_dataframe

# Strings that exercise quoting, escaping, encoding and null handling in the CSV and JSON writers.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " a ",
    'say "hi"',
    '""',
    "a,b",
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\\",
    "\\N",
    "null",
    "#1",
    "ñ星",
]


def ids(df):
    return sorted(row.id for row in df.collect())


class TestInputs:
    def test_missing_input_raises_descriptive_error(self, spark, out):
        with pytest.raises(FileNotFoundError, match="Table 'film' not found"):
            read_table(spark, out, "film")
        with pytest.raises(FileNotFoundError, match="CSV input not found"):
            files.read_csv(spark, out)
        with pytest.raises(FileNotFoundError, match="JSON input not found"):
            files.read_json_lines(spark, out)

    def test_schema_validation_reports_missing_columns_and_type_mismatches(
        self, spark, out
    ):
        spark.range(1).toDF("r_regionkey").write.parquet(f"{out}/region.parquet")
        with pytest.raises(
            SchemaMismatchError,
            match="r_regionkey should be int but is bigint; r_name .* missing",
        ):
            read_table(spark, out, "region", verify=True)


class TestFiles:
    def test_edge_case_strings_round_trip_through_csv_and_json(self, spark, out):
        rows = [(text, row_id, text) for row_id, text in enumerate(EDGE_CASE_TEXTS)]
        df = from_rows(spark, rows, "a string, id int, b string")
        files.write_csv(df.limit(1), f"{out}/csv")
        with pytest.raises(FileExistsError, match="already exists"):
            files.write_csv(df, f"{out}/csv")
        files.write_csv(df, f"{out}/csv", overwrite=True)
        files.write_json_lines(df, f"{out}/json")
        for schema in (None, df.schema):
            assert collect_sorted_rows(
                files.read_csv(spark, f"{out}/csv", schema, line_end="\n")
            ) == sort_rows(rows)
        assert collect_sorted_rows(
            files.read_json_lines(spark, f"{out}/json", df.schema)
        ) == sort_rows(rows)

    def test_overwrite_archives_previous_output_and_leaves_it_intact_on_failure(
        self, spark, tmp_path
    ):
        path = str(tmp_path / "report")
        files.write_output(spark.range(1), path)
        (tmp_path / "report" / "_notes.txt").write_text("by hand")
        with pytest.raises(Exception, match="stopped halfway"):
            files.write_output(
                spark.range(2).filter("raise_error('stopped halfway') IS NULL"),
                path,
                overwrite=True,
            )
        assert collect_sorted_rows(spark.read.parquet(path)) == [(0,)]

        assert collect_sorted_rows(
            files.write_output(spark.range(5, 6), path, overwrite=True)
        ) == [(5,)]
        (archive_dir,) = tmp_path.glob("_replaced/*/report")
        assert (
            archive_dir / "_notes.txt"
        ).read_text() == "by hand" and collect_sorted_rows(
            spark.read.parquet(str(archive_dir))
        ) == [
            (0,)
        ]

    def test_windows_line_endings_are_detected_and_types_inferred(
        self, spark, tmp_path
    ):
        (tmp_path / "people.csv").write_bytes("id,name\r\n1,María\r\n".encode())
        people_df = files.read_csv(spark, str(tmp_path / "people.csv"))
        assert (people_df.dtypes, collect_sorted_rows(people_df)) == (
            [("id", "int"), ("name", "string")],
            [(1, "María")],
        )


class TestVersionedTable:
    @pytest.fixture
    def table(self, spark, out):
        return VersionedTable(spark, out, "id bigint")

    def test_reads_have_snapshot_isolation(self, spark, table):
        assert not table.exists() and ids(table.read()) == []
        table.append(generate_series(spark, 1, 2))
        table.append(generate_series(spark, 3, 3))
        snapshot_df = table.read()
        table.replace(generate_series(spark, 9, 9))
        assert (ids(snapshot_df), ids(table.read())) == ([1, 2, 3], [9])
        assert len(table.obsolete_folders()) == 2

    def test_failed_write_is_not_visible_to_readers(self, spark, table):
        table.replace(generate_series(spark, 1, 1))
        for write in (table.replace, table.append):
            with pytest.raises(Exception, match="broken input"):
                write(make_failing_dataframe(generate_series(spark, 2, 2)))
        table.append(generate_series(spark, 3, 3))
        assert ids(table.read()) == [1, 3]

    def test_replayed_append_is_skipped_even_after_replace(self, spark, table):
        table.append(generate_series(spark, 1, 1), progress=0)
        table.replace(table.read())
        table.append(generate_series(spark, 1, 1), progress=0)
        table.append(generate_series(spark, 2, 2), progress=1)
        assert ids(table.read()) == [1, 2]

    def test_serial_ids_stay_contiguous_across_empty_appends(self, spark, table):
        for row_count in (2, 0, 1, 0, 2):
            table.append_numbered(spark.range(row_count).toDF("n"), "id", ["n"])
        assert (ids(table.read()), table.state().version) == ([1, 2, 3, 4, 5], 5)

    def test_appends_are_compacted_into_fewer_directories(self, spark, out):
        table = VersionedTable(spark, out, "id bigint", pack_after=2)
        for row_id in range(5):
            table.append(generate_series(spark, row_id, row_id))
        state = table.state()
        assert (ids(table.read()), state.rows, len(state.base), len(state.appends)) == (
            [0, 1, 2, 3, 4],
            5,
            2,
            1,
        )

    def test_conflicting_concurrent_write_is_rejected(self, spark, table):
        with pytest.raises(FileExistsError):
            table.replace(
                generate_series(spark, 1, 1),
                check=lambda _: table.append(generate_series(spark, 2, 2)),
            )
        assert ids(table.read()) == [2]


def test_keyed_table_keeps_highest_version_after_compaction(spark, out):
    table = KeyedTable(spark, out, "id int, v string")
    table.replace(
        from_rows(spark, [(1, "copy"), (2, "copy"), (3, "copy")], "id int, v string")
    )
    late_images = [(1, "old", 4, False), (2, "revived", 5, False), (4, "new", 1, False)]
    for images in ([(1, "new", 5, False)], [(2, None, 6, True)], late_images):
        table.merge(
            from_rows(
                spark, images, f"id int, v string, {VERSION} bigint, {DELETED} boolean"
            )
        )
        table.tidy(merges=2)
    assert collect_sorted_rows(table.read()) == [(1, "new"), (3, "copy"), (4, "new")]
    assert len(table.stored.state().appends) == 1


def test_compaction_preserves_concurrent_merge_and_key_lookup_uses_range_filters(
    spark, as_if_large, out
):
    table = KeyedTable(spark, out, "id bigint, v int")

    def upsert_range(first_id, last_id, value):
        table.merge(
            to_base_images(
                generate_series(spark, first_id, last_id).withColumn("v", lit(value))
            )
        )

    def rewrite_with_concurrent_merge(*args, **kwargs):
        upsert_range(3, 3, 3)
        VersionedTable.rewrite(table.stored, *args, **kwargs)

    upsert_range(1, 900, 1)
    upsert_range(2, 3, 2)
    with patch.object(table.stored, "rewrite", rewrite_with_concurrent_merge):
        table.tidy(merges=2)
    state = table.stored.state()
    assert (len(state.base), len(state.appends), state.rows, state.appended_rows) == (
        1,
        1,
        901,
        1,
    )

    matched_df = table.read_keys(
        from_rows(spark, zip([2, 3, 3, 800, None, -(2**63), 2**63 - 1]), "id bigint")
    )
    assert "LessThanOrEqual(id,800)" in get_physical_plan(
        matched_df
    ) and collect_sorted_rows(matched_df) == [(2, 2), (3, 3), (800, 1)]


class TestGenerators:
    def test_values_are_uniform_independent_and_in_range(self, spark):
        sales_df = generators.generate_sales(spark, 20_000)
        min_max_exprs = [
            agg_fn(column) for column in sales_df.columns for agg_fn in (F.min, F.max)
        ]
        bounds = tuple(sales_df.agg(*min_max_exprs).first())
        assert bounds == (
            1,
            20_000,
            1,
            8,
            1,
            8,
            1,
            5,
            date(2024, 1, 1),
            date(2024, 12, 30),
        )
        pair_counts = [
            row["count"]
            for row in sales_df.groupBy("client_id", "product_id").count().collect()
        ]
        assert (
            len(pair_counts) == 64 and 240 < min(pair_counts) and max(pair_counts) < 390
        )

        end = datetime(2024, 4, 1)
        earliest, latest = (
            generators.generate_orders(spark, 2_000, end)
            .agg(F.min("created_at"), F.max("created_at"))
            .first()
        )
        assert end - timedelta(hours=12) <= earliest < latest < end
        departments = (
            generators.generate_employees(spark, 200)
            .select("department")
            .distinct()
            .collect()
        )
        assert {row.department for row in departments} == set(generators.DEPARTMENTS)

    def test_rows_depend_on_seed_but_not_on_partitioning(self, spark):
        small_df = generators.measures(spark, 10, seed=1)
        large_df = generators.measures(spark, 1_000, seed=1)
        assert (
            collect_sorted_rows(small_df)
            == collect_sorted_rows(large_df.filter("id <= 10"))
            != collect_sorted_rows(generators.measures(spark, 10, seed=2))
        )

    def test_literal_rows_take_precedence(self, spark):
        founders = [
            (1, "First Founder", "IT", Decimal(1)),
            (9, "Second Founder", None, None),
        ]
        employees_df = generators.upsert_literal_rows(
            generators.generate_employees(spark, 2), founders
        )
        assert [row[:2] for row in collect_sorted_rows(employees_df)] == [
            (1, "First Founder"),
            (2, "Employee 2"),
            (9, "Second Founder"),
        ]
