"""End-to-end tests for the command-line interface."""

import json

import pytest

from tapewise.cli import main
from tapewise.plans.catalog import QUERIES
from tapewise.sources.tables import read_table
from tests.tables import NOON, timestamp_at_minute

INPUT_LINES = [(11, NOON, f"A,10,{NOON}"), (12, NOON, f"A,20,{timestamp_at_minute(1)}")]
CHANGES = [(1, 1, "update", NOON, "one", 50.0, 10.0, None)]
BOOKED_TRADES = [(1, "one", 6.0, "buy", "A", 2.0, NOON, 1)]


def test_list_command_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)
    assert all(description.endswith(".") for description in descriptions.values())
