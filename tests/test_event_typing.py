"""Typing of click lines: each field is parsed once per line. The lines are made up for the test."""

from shopmetrics.plans import staging
from tests import fixtures


def test_a_filter_on_typed_events_does_not_type_them_again(spark, capsys):
    lines = staging.parse_click_lines(fixtures.click_lines(spark).repartition(2))
    staging.usable_events(staging.type_events(lines)).explain()
    plan = capsys.readouterr().out
    assert plan.count("dd/MM/yyyy H:mm") == 1
