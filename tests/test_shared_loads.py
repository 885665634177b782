"""Two pipelines that ingest the same files parse them only once. All lines, valid or malformed, are synthetic."""

from pathlib import Path

import pytest

from smeltery.jobs import (
    bronze,
    change_feed,
    declared,
    end_to_end,
    gold,
    names,
    silver,
    table_checks,
)
from smeltery.sinks.updates import rewrite
from smeltery.sources.delimited import EvolvingDelimitedFormat
from smeltery.sources.json_lines import JsonLinesFormat
from smeltery.sources.provenance import INGESTED_AT
from tests.support import assert_rows_equal, land


@pytest.fixture
def parsed(monkeypatch):
    """Return a list that records a file's name each time it is parsed."""
    parsed_files = []

    def spy_on(read_fn):
        def wrapper(file_format, spark, files, known):
            parsed_files.extend(Path(path).name for path in files)
            return read_fn(file_format, spark, files, known)

        return wrapper

    for format_cls in (EvolvingDelimitedFormat, JsonLinesFormat):
        monkeypatch.setattr(format_cls, "read", spy_on(format_cls.read))
    return parsed_files


@pytest.fixture
def sources(tmp_path, monkeypatch):
    """Write landing files for an end-to-end run and stub out every step after Bronze."""
    downstream_steps = {
        silver: "build_silver stream_orders stream_events",
        gold: "build_gold",
        change_feed: "follow_changes",
        declared: "follow_changes refresh_gold",
        table_checks: "enforce_checks",
    }
    for module, steps in downstream_steps.items():
        for step in steps.split():
            monkeypatch.setattr(module, step, lambda *_: None)
    land(
        tmp_path / "orders" / "d1", "1.csv", "order_id|quantity", "a|1", "a|1", "|junk"
    )
    land(
        tmp_path / "orders" / "d2", "2.csv", "quantity|order_id|Order_Id|a.b", "2|b|x|7"
    )
    land(
        tmp_path / "events",
        "events.json",
        '{"event_id": null, "user": {"age": 3}}',
        '{"event_id": "cut',
        "{}",
        "{}",
    )
    land(
        tmp_path / "changes",
        "changes.json",
        '{"op": "INSERT", "ts_ms": "soon", "after": {"order_id": "a"}}',
    )
    return names.Sources.under(str(tmp_path))


def test_run_all_parses_each_file_once_and_writes_bronze_per_pipeline(
    target, sources, parsed
):
    end_to_end.run_all(sources, target)
    assert sorted(parsed) == ["1.csv", "2.csv", "changes.json", "events.json"]
    for name in declared.TIERS["bronze"]:
        main_table = target[name]
        declared_table = target.sibling("_declared")[name]
        assert declared_table.latest().schema == main_table.latest().schema
        assert declared_table.latest().input_files == main_table.latest().input_files
        assert declared_table.latest().folder.startswith(declared_table.data_folder)
        assert_rows_equal(
            declared_table.read().drop(INGESTED_AT), main_table.read().drop(INGESTED_AT)
        )


def test_failed_loads_do_not_block_incremental_pipeline(target, sources, monkeypatch):
    def fail(*_):
        raise RuntimeError("power cut")

    monkeypatch.setattr(bronze, "ingest_orders_and_events", fail)
    monkeypatch.setattr(change_feed, "apply_change_feed", fail)
    with pytest.raises(RuntimeError, match="power cut"):
        end_to_end.run_all(sources, target)
    assert [
        target.sibling("_declared")[name].read().count()
        for name in declared.TIERS["bronze"]
    ] == [4, 4, 1]


def test_reparses_files_when_schema_may_differ_or_table_was_rewritten(
    target, tmp_path, parsed
):
    landing_dir, other_target = tmp_path / "orders", target.sibling("_other")

    def land_and_ingest(file_name, *lines):
        land(landing_dir, file_name, "order_id|size", *lines)
        bronze.ingest_orders(str(landing_dir), target)

    def ingest_and_get_reparsed_files():
        parsed.clear()
        bronze.ingest_orders(str(landing_dir), other_target, loaded=target)
        return parsed

    land_and_ingest("1.csv", "a|1")
    land_and_ingest("2.csv", "b|XL")
    assert ingest_and_get_reparsed_files() == ["1.csv", "2.csv"]
    land_and_ingest("3.csv", "c|S")
    assert ingest_and_get_reparsed_files() == ["3.csv"]
    assert_rows_equal(
        other_target[names.BRONZE_ORDERS].read().select("size"),
        [("1",), ("XL",), ("S",)],
    )

    landing_dir, target, other_target = (
        tmp_path / "more",
        target.sibling("_rewritten"),
        target.sibling("_late"),
    )
    land_and_ingest("4.csv", "d|4")
    rewrite(target[names.BRONZE_ORDERS], lambda df: df.filter("size <> 4"))
    target[names.BRONZE_ORDERS].discard_earlier_versions()
    assert ingest_and_get_reparsed_files() == ["4.csv"]
    land_and_ingest("5.csv")
    assert ingest_and_get_reparsed_files() == ["5.csv"]
    assert_rows_equal(other_target[names.BRONZE_ORDERS].read().select("size"), [(4,)])
