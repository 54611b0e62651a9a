"""Test that incremental daily registry runs match a full rebuild after every upload. All uploads are synthetic."""

import random

import numpy as np
import pytest

from tallyhouse.plans.registry_days import registry_day_run
from tallyhouse.registry import jobs as registry
from tallyhouse.registry.tables import FIRST_TRADES, HOLDER_FLOW, REJECTED_UPLOADS
from tallyhouse.research import continuation
from tallyhouse.research import jobs as research
from tallyhouse.research.continuation import LOOKBACK_SESSIONS
from tallyhouse.research.tables import MARKET_FEATURES, NEWCOMER_FORECASTS
from tallyhouse.sources.tables import TRADES
from tallyhouse.sources.warehouse import Warehouse
from tests.by_hand.basics import group_rows
from tests.rows import at, day, holding, make_trade
from tests.support import assert_same_rows, load, tuples
from tests.test_uploads import upload, reference_uploads


def reference_sessions(trades_by_date: dict, register_by_date: dict) -> dict:
    """Compute newcomers, leavers, mean50_ratio and the forecast for each trading session of one symbol."""
    seen_traders = set()
    prices = []
    seller_counts = []
    features = []
    newcomer_counts = []
    sessions = {}
    for i, (trade_date, rows) in enumerate(sorted(trades_by_date.items())):
        rows = {row["ticket"]: row for row in rows}.values()
        buyers, sellers = ({row[side] for row in rows} for side in ("buyer", "seller"))
        newcomer_counts.append(len(buyers - seen_traders))
        seen_traders |= buyers | sellers
        prices.append(
            sum(row["volume"] * row["price"] for row in rows)
            / sum(row["volume"] for row in rows)
        )
        seller_counts.append(len(sellers))
        sellers_growth = (
            np.mean(seller_counts[-50:]) / np.mean(seller_counts[-51:-1]) if i else 0
        )
        price_levels = min(prices[-20:]), np.mean(prices[-20:]), np.mean(prices[-50:])
        features.append(
            [sellers_growth, *(level / prices[-1] for level in price_levels)]
        )
        forecast = None
        if i >= 50:
            centred = np.array(features) - np.mean(features[:-1], axis=0)
            labels = np.array(newcomer_counts[1:])
            coefficients = np.linalg.lstsq(
                centred[:-1], labels - labels.mean(), rcond=1e-10
            )[0]
            forecast = labels.mean() + centred[-1] @ coefficients
        holders = {
            row["holder"]
            for row in register_by_date.get(trade_date, [])
            if row["shares"] > 0
        }
        sessions[trade_date] = (
            newcomer_counts[-1],
            len(sellers - holders),
            features[-1][-1],
            forecast,
        )
    return sessions


def reference_publications(data_dir: str) -> list[tuple]:
    trades, register = (
        {
            symbol: group_rows(rows, date_col)
            for symbol, rows in group_rows(load(data_dir, table), "symbol").items()
        }
        for table, date_col in (
            ("trades", "trade_date"),
            ("share_register", "report_date"),
        )
    )
    published = []
    for symbol, received_at, status, new_trades, new_register in reference_uploads(
        load(data_dir, "landed_files")
    ):
        if status == "accepted":
            previous = reference_sessions(
                trades.setdefault(symbol, {}), register.setdefault(symbol, {})
            )
            trades[symbol] |= (uploaded := group_rows(new_trades, "trade_date"))
            register[symbol] |= group_rows(new_register, "report_date")
            published += [
                (
                    symbol,
                    received_at,
                    trade_date,
                    trade_date in uploaded,
                    previous.get(trade_date, [None])[0],
                    *values,
                )
                for trade_date, values in reference_sessions(
                    trades[symbol], register[symbol]
                ).items()
                if trade_date >= min(uploaded)
            ]
    return published


def generate_random_days(
    rng: random.Random, *days: int, symbol: str = "S"
) -> tuple[list[dict], list[dict]]:
    def pick_holder(day_offset: int) -> str:
        return str(day_offset // 2 + rng.randrange(9))

    trades = [
        make_trade(d, pick_holder(d), pick_holder(d), 5, rng.randint(90, 110), symbol)
        for d in days
        for _ in range(4)
    ]
    return trades, [
        holding(d, holder, 5, symbol)
        for d in days
        for holder in {pick_holder(d) for _ in range(5)}
    ]


@pytest.fixture(scope="module")
def history():
    trades, register = generate_random_days(random.Random(0), *range(-140, 0, 2))
    return {
        "trades": [*trades, *trades[:9], make_trade(1, "a", "b", symbol="idle")],
        "share_register": register,
    }


def assert_matches_rebuild(
    warehouse: Warehouse, data_dir: str, rebuild_dir: str
) -> None:
    for job in (
        registry.daily_upload_load,
        registry.holder_flow,
        research.market_features,
        research.newcomer_forecast,
    ):
        job(warehouse.spark, data_dir, rebuild_dir)
    for table in (HOLDER_FLOW, MARKET_FEATURES, NEWCOMER_FORECASTS):
        assert_same_rows(
            warehouse.read(table),
            Warehouse(warehouse.spark, data_dir, rebuild_dir).read(table).toArrow(),
        )


def test_publications_match_reference_on_sample_data(spark, data_dir):
    assert_same_rows(
        registry_day_run(spark, data_dir), reference_publications(data_dir)
    )


def test_batched_new_days_and_corrections_match_rebuild_after_restart(
    spark, history, make_data, warehouse_dir, tmp_path, stop_before_commit
):
    rng, files = random.Random(1), []
    upload_specs = [
        ("S", 1),
        ("S", -30, 2),
        ("S", -30),
        ("S", -141, -7),
        ("S", 3),
        ("new", 2),
        ("new", 1),
    ]
    for hour, (symbol, *days) in enumerate(upload_specs):
        files += upload(
            *generate_random_days(rng, *days, symbol=symbol), symbol, at(6, hour)
        )
    data = make_data(
        **history, landed_files=files + upload([], [], received_at=at(6, 1, 30))
    )
    stop_before_commit("market_features", after=1)
    with pytest.raises(InterruptedError):
        registry_day_run(spark, data, warehouse_dir, uploads_at_once=3)
    assert_same_rows(
        registry_day_run(spark, data, warehouse_dir, uploads_at_once=3),
        reference_publications(data),
    )
    warehouse = Warehouse(spark, data, warehouse_dir)
    assert_matches_rebuild(warehouse, data, str(tmp_path / "rebuilt"))
    assert tuples(warehouse.read(REJECTED_UPLOADS).select("verdict")) == [
        ("empty_trades",)
    ]


def test_earlier_uploads_do_not_recompute_from_correction_date_and_lines_are_parsed_once(
    spark, history, make_data, monkeypatch, written_plans
):
    rng = random.Random(2)
    files = []
    first_date_by_step = {}
    original_publish = continuation.publish

    def spy_publish(warehouse, restated):
        step_dates_df = restated.sessions.dropna(subset=["flow"]).select(
            "step", "trade_date"
        )
        first_date_by_step.update(reversed(tuples(step_dates_df)))
        original_publish(warehouse, restated)

    for hour, day_offset in enumerate((1, 2, 3, -30, 4, -100)):
        files += upload(
            *generate_random_days(rng, day_offset, symbol="S"), "S", at(6, hour)
        )
    data = make_data(**history, landed_files=files)
    monkeypatch.setattr(continuation, "publish", spy_publish)
    assert_same_rows(registry_day_run(spark, data), reference_publications(data))
    assert first_date_by_step == dict(
        enumerate(map(day, (1, 1, -30, -30, -100, -100)), start=1)
    )
    assert sum("split(line" in plan for plan in written_plans) == 2


def test_new_day_reads_only_lookback_window_and_correction_retracts_first_trades(
    spark, history, make_data, warehouse_dir, tmp_path, monkeypatch
):
    data = make_data(**history)
    inbox = tmp_path / "inbox"
    files = []
    days_read = {}
    original_read = Warehouse.read
    warehouse = Warehouse(spark, data, warehouse_dir)

    def spy_read(self, table, days=None, **kwargs):
        days_read.setdefault(table.name, []).append(days and sorted(days))
        return original_read(self, table, days, **kwargs)

    def upload_and_run(hour: int, *trades: dict) -> list[tuple]:
        register = [
            holding((row["trade_date"] - day(0)).days, row["buyer"], 10)
            for row in trades
        ]
        for file in upload(trades, register, received_at=at(6, hour)):
            files.append(file)
            partition_dir = (
                inbox
                / f"kind={file['kind']}/ref_key=S/received_at={file['received_at']:%Y%m%dT%H%M%S}"
            )
            partition_dir.mkdir(parents=True)
            (partition_dir / "upload.zip").write_bytes(file["body"])
        days_read.clear()
        return tuples(registry_day_run(spark, data, warehouse_dir, inbox=str(inbox)))

    monkeypatch.setattr(Warehouse, "read", spy_read)
    upload_and_run(1, make_trade(1, "first", "old"))
    upload_and_run(2, make_trade(2, "first", "old"))
    assert days_read["trades"] == days_read["share_register"] == [[]]
    assert [len(days) for days in days_read["carried_sessions"]] == [LOOKBACK_SESSIONS]

    published = upload_and_run(3, make_trade(1, "other", "old"))
    assert days_read["trades"] == [[day(1), day(2)]]
    assert published[-1][2:6] == (day(2), False, 0, 1)
    assert tuples(warehouse.read(FIRST_TRADES).where("holder = 'first'")) == [
        ("S", day(2), "first")
    ]
    data_with_uploads = make_data(**history, landed_files=files)
    assert_same_rows(published, reference_publications(data_with_uploads))
    assert_matches_rebuild(warehouse, data_with_uploads, str(tmp_path / "rebuilt"))

    # Corrupt the archives on purpose: a run that re-read them would reject them.
    for archive in inbox.rglob("*.zip"):
        archive.write_bytes(b"spoilt")
    commits = list(map(warehouse.commits, warehouse.written_tables()))
    assert (
        tuples(registry_day_run(spark, data, warehouse_dir, inbox=str(inbox)))
        == published
    )
    assert list(map(warehouse.commits, warehouse.written_tables())) == commits

    upload_and_run(0, make_trade(2, "held up", "old"))
    assert tuples(warehouse.read(TRADES, [day(2)]).select("buyer")) == [("first",)]
