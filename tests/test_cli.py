from datetime import datetime

from tallyhouse import cli
from tallyhouse.migration.cutover import CutoverLog
from tallyhouse.sources.files import read_csv


def test_help_lists_every_command():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.get_commands())


def test_saves_result_as_csv(spark, tiny_dir, out):
    assert (
        cli.main(
            ["top_customers", tiny_dir, "--n", "3", "--save", out, "--format", "csv"]
        )
        == 0
    )
    assert [row.position for row in read_csv(spark, out).collect()] == [1, 2, 3]


def test_sql_can_call_rental_functions(spark, tiny_dir, capsys):
    statement = """
        WITH regulars AS (SELECT * FROM renter WHERE customer_id = (SELECT mode(customer_id) FROM payment))
        SELECT listagg(customer_tier(customer_id), ', ') FROM regulars"""
    assert cli.main(["rental_sql", tiny_dir, statement]) == 0
    assert "Gold" in capsys.readouterr().out


def test_failed_validation_prints_report_and_exits_with_1(spark, tiny_dir, out, capsys):
    for _ in range(2):
        assert cli.main(["validate_migration", tiny_dir, out]) == 1
        stdout = capsys.readouterr().out
        assert "verdict" in stdout
    assert cli.main(["read_stored_table", f"{out}/validation_report"]) == 0
    assert capsys.readouterr().out == stdout


def test_cutover_to_drifted_replica_requires_force(spark, tiny_dir, out):
    assert cli.main(["cut_over", tiny_dir, out, "operator"]) == 1
    assert (
        cli.main(
            ["cut_over", tiny_dir, out, "operator", "--force", "--at", "2024-04-08"]
        )
        == 0
    )
    assert CutoverLog(spark, out).latest() == (1, datetime(2024, 4, 8), "operator")


def test_missing_table_exits_with_1(spark, out, caplog):
    assert cli.main(["film_prices", out]) == 1
    assert "Table 'film' not found" in caplog.text


def test_audit_history_reads_from_customer_store(spark, awkward_dir, out, capsys):
    assert (
        cli.main(
            [
                "customer_bulk_update",
                awkward_dir,
                "--output-dir",
                out,
                "--user",
                "clerk",
            ]
        )
        == 0
    )
    capsys.readouterr()
    # This synthetic email comes from the edge-case dataset.
    assert cli.main(["audit_history", out, " A@EXAMPLE.test "]) == 0
    assert "clerk" in capsys.readouterr().out


def test_people_reports_run_on_csv_and_json_files(spark, tmp_path, capsys):
    # Both person records are synthetic.
    (tmp_path / "people.csv").write_text("id,name,age,city\n1,Ana,31,Norte\n")
    (tmp_path / "people.json").write_text(
        '{"id": 2, "nombre": "Bo", "edad": 24, "ciudad": "Sur"}\n'
    )
    assert (
        cli.main(["older_people", str(tmp_path / "people.csv"), "--city", "Norte"]) == 0
    )
    assert cli.main(["age_statistics", str(tmp_path / "people.csv")]) == 0
    options = ["--json-lines", "--fields", "id", "nombre", "edad", "ciudad"]
    assert cli.main(["age_bands", str(tmp_path / "people.json"), *options]) == 0
    assert {"Ana", "31.0", "Joven"} <= set(
        capsys.readouterr().out.replace("|", " ").split()
    )


def test_salary_report_runs_on_seeded_employees(spark, tiny_dir, out, capsys):
    assert (
        cli.main(["generate_seed_tables", tiny_dir, "--output-dir", out, "--at", "now"])
        == 0
    )
    assert cli.main(["salary_statistics", f"{out}/employees"]) == 0
    assert "Engineering" in capsys.readouterr().out
