import pytest

from tests.builders import make_report_document, make_stack_frame, table, write_folder
from tracelake import schemas
from tracelake.cli import main


@pytest.fixture
def export(tmp_path):
    reports = {
        f"{n}.json": make_report_document(
            account="A", table="t", stack=[make_stack_frame()] * 2
        )
        for n in range(3)
    }
    return write_folder(tmp_path / "export", reports)


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args: str) -> str:
        main(args, spark)
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


def test_published_tables_are_visible_to_later_commands(run, lake, export):
    first_options = ("--lake-name", lake.name)
    second_options = ("--lake-name", f"{lake.name}_2")
    assert "|192.0.2.1|6|" in run(
        "load", lake.root, "ingest", "--export", export, "--wide", *first_options
    )
    statement = "SELECT max(ErrorClassName) FROM error_traces"
    assert "|Boom|" in run(
        "load", lake.root, "sql", "--sql", statement, *second_options
    )
    assert "|Raw|crashes|3|" in run("storage", lake.root)


def test_merge_is_idempotent(run, lake, export):
    for expected_row in ("|0|3|3|inserted|", "|3|0|3|unchanged|"):
        assert expected_row in run("merge", lake.root, export, "--lake-name", lake.name)


def test_account_report_writes_csv(run, export, tmp_path):
    assert "|t|3|" in run("account", export, "A", "--csv", str(tmp_path / "out"))
    [days_csv] = (tmp_path / "out" / "days").glob("[!.]*.csv")
    assert days_csv.read_text() == "date,error_count\n2024-03-01,3\n"


def test_runs_predefined_query_by_name(run, data_dir):
    assert "|rank_no|RequestIpAddress|IpCount|" in run("query", "top_ips", data_dir)


def test_profiles_folder_and_loads_it_as_entities(run, lake, export):
    assert "|Error.StackTrace[].LineNumber|bigint|6|3|0.json|" in run("profile", export)
    output = run("entities", lake.root, export, "things", "--lake-name", lake.name)
    assert "|OccurredOn|3|3|" in output


def test_inventory_replaces_export_listing(spark, run, lake, export, tmp_path):
    inventory_path = str(tmp_path / "inventory")
    table(spark, [("1.json", 9, None)] * 2, schemas.LISTING_SCHEMA).write.parquet(
        inventory_path
    )
    assert "|t|1|" in run("account", export, "A", "--export-inventory", inventory_path)
    for command in ("land", "compact"):
        options = ("--export-inventory", inventory_path, "--lake-name", lake.name)
        output = run(command, lake.root, export, *options)
        assert "1.json" in output and "2.json" not in output
