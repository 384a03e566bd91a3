import inspect
from datetime import datetime

import pytest

from deskpulse.catalog import get_all_jobs
from deskpulse.cli import build_parser, main
from deskpulse.plans.documents.generation import load_quoting_model
from deskpulse.sinks.tables import Table
from tests.support import START, add_file, body, make_source, stored


def test_every_job_is_a_subcommand_listed_in_help():
    parser = build_parser()
    assert all(name in parser.format_help() for name in get_all_jobs())
    for name, job in get_all_jobs().items():
        output_args = (
            ["--output", "out"] if "output" in inspect.signature(job).parameters else []
        )
        assert parser.parse_args([name, "--source", "in", *output_args]).command == name


def test_options_are_parsed_to_parameter_types():
    def parse(name, *options):
        return build_parser().parse_args(
            [name, "--source", "in", "--output", "out", *options]
        )

    assert parse(
        "ticket_queue_lifecycle", "--as-of", "2024-02-01T06:00"
    ).as_of == datetime(2024, 2, 1, 6)
    assert parse(
        "generated_answers",
        "--model",
        f"{load_quoting_model.__module__}:load_quoting_model",
    ).model()


def test_job_that_writes_tables_requires_output():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["ticket_table_load", "--source", "in"])


def test_result_can_be_saved(spark, tmp_path, output):
    source = make_source(
        tmp_path / "source",
        api_requests=[(1, "ticket", START, body(issue="Up and running"))],
    )
    lexicon_args = ["--positive", "up", "run", "--negative"]
    main(
        [
            "ticket_lexicon_sentiment",
            "--source",
            source,
            "--result",
            f"{output}/scores",
            *lexicon_args,
        ]
    )
    assert stored(spark, output, "scores") == [(1, "ticket", 2, 0, 2)]


def test_streamed_table_can_be_compacted_and_shown(spark, tmp_path, output, capsys):
    source = make_source(
        tmp_path / "source", api_requests=[(1, "ticket", START, body(name="Ann"))]
    )
    add_file(source, "api_requests", [(2, "ticket", START, body(name="Bob"))])
    main(
        [
            "stream_ticket_intake",
            "--source",
            source,
            "--output",
            output,
            "--files-per-batch",
            "1",
        ]
    )
    tickets = Table.open(spark, f"{output}/tickets")
    assert len(tickets.commits()) == 2
    main(["compact", tickets.path])
    main(["show", tickets.path])
    stdout = capsys.readouterr().out
    assert len(tickets.commits()) == 1 and "Ann" in stdout and "Bob" in stdout
