"""End-to-end tests that run the jobs through the CLI."""

from __future__ import annotations

import pytest

from renown.cli import build_parser, main
from renown.cli.commands import COMMANDS
from renown.models.network import export_lexicon_to_onnx
from renown.plans.dashboard import Dashboard
from renown.queries import dashboard_sql
from renown.sources.review_csv import write_review_csv
from renown.sources.store import ProductStore
from renown.sources.tables import read_table
from tests.support import assert_matches_sql, make_table

STREAM_ARGS = "--output {out}/live --checkpoint {out}/progress"
TOPIC_ARGS = "--topic {tables}/topic_records.parquet"
REVIEWS_ARGS = "--reviews {tables}/labelled_reviews.parquet"
SERVICE_ARGS = "--tables {tables} --topic {out}/topic --store {out}/store"


@pytest.fixture
def run(spark, small_dir, tmp_path):
    return lambda command: main(
        [arg.format(tables=small_dir, out=tmp_path) for arg in command.split()]
    )


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([name, "--help"])
    assert "options:" in capsys.readouterr().out


def test_query_writes_result_to_output_directory(spark, run, small_dir, tmp_path):
    run("query reputation_totals --tables {tables} --output {out}/totals")
    output_df = spark.read.parquet(str(tmp_path / "totals"))
    assert_matches_sql(output_df, small_dir, dashboard_sql.REPUTATION_TOTALS)


def test_end_to_end_pipeline_builds_dashboard(spark, run, small_dir, tmp_path):
    write_review_csv(
        read_table(spark, small_dir, "labelled_reviews"), str(tmp_path / "csv"), True
    )
    run("train --csv {out}/csv --header --model {out}/model")
    run(
        "collect --tables {tables} --topic {out}/topic --run-id 3 --comments-per-country none"
    )
    run(
        "refresh --topic {out}/topic --store {out}/store --classifier {out}/model --budget 7"
    )
    run("compact --store {out}/store")
    run("dashboard --tables {tables} --store {out}/store --output {out}/dashboard")
    totals = (
        Dashboard.read(spark, str(tmp_path / "dashboard")).table("totals").collect()
    )
    assert max(row.total for row in totals) == 7
    assert ProductStore(spark, str(tmp_path / "store")).pending_changes() == 0


def test_builds_and_shows_dashboard_for_single_product(
    spark, odd_dir, tmp_path, capsys
):
    input_args = ["--tables", odd_dir, "--store", f"{tmp_path}/store"]
    output_dir = f"{tmp_path}/dashboard"
    main(["import-store", *input_args])
    main(["dashboard", *input_args, "--output", output_dir, "--product", "Blue Kettle"])
    assert [
        row[0] for row in Dashboard.read(spark, output_dir).summary().collect()
    ] == ["Blue Kettle"]
    capsys.readouterr()
    main(["show", "Blue Kettle", "--dashboard", output_dir, "--country", "France"])
    stdout = capsys.readouterr().out
    assert all(
        f"{panel}|" in stdout
        for panel in ("totals", "countries", "donut", "map", "cloud")
    )


def test_external_onnx_model_scores_with_custom_vocabulary(spark, run, tmp_path):
    tokens = ["[PAD]", "the", "[UNK]", "[CLS]", "[SEP]"]
    (tmp_path / "vocab.txt").write_text("\n".join(tokens))
    lexicon = [
        (token_id, token, int(token == "the"), False)
        for token_id, token in enumerate(tokens)
    ]
    export_lexicon_to_onnx(
        make_table(spark, "lexicon", lexicon), str(tmp_path / "the.onnx")
    )
    model_args = "--network {out}/the.onnx --vocabulary {out}/vocab.txt"
    run(f"refresh {TOPIC_ARGS} --store {{out}}/store {model_args}")
    rows = ProductStore(spark, str(tmp_path / "store")).read().dropna().collect()
    assert {row.sentiment for row in rows if " the " in row.text} == {1}
    assert {row.sentiment for row in rows if "th" not in row.text.lower()} == {0}


def test_dashboard_command_exits_when_store_is_missing(run):
    with pytest.raises(SystemExit, match="no store"):
        run(
            "dashboard --tables {tables} --store {out}/missing --output {out}/dashboard"
        )


@pytest.mark.parametrize(
    "lines",
    [
        ["catalog --tables {tables} --output {out}/catalog"],
        ["merge-listings --tables {tables} --output {out}/listing"],
        [f"serve-requests {SERVICE_ARGS} --run-id 1"],
        [f"refresh-due {SERVICE_ARGS} --as-of 2024-07-01T02:00+02:00 --days 3"],
        [
            f"learn-weights {REVIEWS_ARGS} --tables {{tables}} --output {{out}}/weights",
            "import-store --tables {tables} --store {out}/store",
            "rescore --store {out}/store --weights {out}/weights",
        ],
        [
            f"stream-scores {TOPIC_ARGS} --tables {{tables}} {STREAM_ARGS} --files-per-batch 1"
        ],
        [f"history {TOPIC_ARGS} --tables {{tables}} --output {{out}}/history"],
        [
            "import-store --tables {tables} --store {out}/store",
            "inventory --store {out}/store",
        ],
        [
            f"select-model {REVIEWS_ARGS} --model {{out}}/model",
            f"stream-days {TOPIC_ARGS} {STREAM_ARGS} --classifier {{out}}/model",
        ],
        [f"stream-pages --tables {{tables}} {STREAM_ARGS}"],
        [f"stream-unique {TOPIC_ARGS} {STREAM_ARGS}"],
        [
            f"stream-store {TOPIC_ARGS} --tables {{tables}} --store {{out}}/store --checkpoint {{out}}/at"
        ],
        [f"stream-markers {TOPIC_ARGS} --tables {{tables}} {STREAM_ARGS}"],
        [f"stream-terms {TOPIC_ARGS} --tables {{tables}} {STREAM_ARGS}"],
        [f"stream-orders --tables {{tables}} --store {{out}}/store {STREAM_ARGS}"],
    ],
    ids=lambda lines: lines[-1].split()[0],
)
def test_job_prints_result_table(run, capsys, lines):
    for command in lines:
        capsys.readouterr()
        run(command)
    assert (
        sum(line.startswith("|") for line in capsys.readouterr().out.splitlines()) > 1
    )
