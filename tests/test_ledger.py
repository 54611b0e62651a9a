import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.functions import concat, isnull, lit, substr

from tallyhouse.ledger import (
    holder_list,
    holders,
    jobs,
    privacy,
    restatement,
    rights,
    tables,
    transfers,
)
from tallyhouse.operators import replay
from tallyhouse.operators.replay import accepted
from tallyhouse.plans.ledger import ledger_daily_run
from tallyhouse.sources.exports import read_export
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import LEDGER_REQUESTS, PRIVATE_REGISTER
from tallyhouse.sources.warehouse import Warehouse
from tests.by_hand import ledger as by_hand
from tests.rows import day, holding, make_private_holder, request
from tests.support import assert_same_rows, load, settings, tuples, write_tables

EXPECTED = {
    jobs.apply_transfers: lambda *rows: by_hand.transfers(*rows)[0],
    jobs.transfer_statement: by_hand.statements,
    jobs.restate_transfers: lambda *rows: by_hand.apply_restatements(*rows)[0],
    jobs.book_transfers: by_hand.bookings,
    jobs.maintain_holders: by_hand.holder_lists,
    jobs.rights_ledger: lambda *rows: by_hand.RightsLedger(*rows).ledger(),
    jobs.rights_report_export: lambda *rows: by_hand.RightsLedger(*rows).sheet(),
    jobs.close_rights_issue: lambda *rows: by_hand.RightsLedger(*rows).closings(),
}


def generate_conflicting_ledger(seed, companies="PQR", per_kind=40):
    """A register and many conflicting requests among few holders, with nulls, strangers and repeats."""
    rng = random.Random(seed)
    people = ["01", "02", "03", "04", "05", "99"]
    names = ["Ava", " Ava ", "Bo  Li", "Bo Li", "Cy", "Di", "", None]
    register, requests, ids = [], [], iter(rng.sample(range(1, 10_000), 9_999))
    for symbol in companies:
        register += [
            make_private_holder(
                p, rng.choice([0, 7, 10, 25]), symbol, full_name=rng.choice(names[:5])
            )
            for p in people
        ]
        register += [
            make_private_holder("01", 12, symbol),
            make_private_holder(None, 3, symbol),
            make_private_holder("06", 0, symbol, -200),
        ]

        def add(kinds, parties, refs=(None,), number=per_kind):
            made = [
                request(
                    next(ids),
                    rng.choice(kinds),
                    symbol=symbol,
                    on=rng.randrange(8),
                    ref_id=rng.choice(refs),
                )
                | {
                    "party": rng.choice(parties),
                    "counterparty": rng.choice(parties),
                    "full_name": rng.choice(names),
                }
                | {
                    "quantity": rng.choice([None, 0, -2, *range(1, 14), 30]),
                    "amount": rng.choice([None, 50]),
                }
                for _ in range(number)
            ]
            requests.extend(made + made[:3])
            return [row["request_id"] for row in made]

        sold = add(["transfer"], people * 4 + ["06", None])
        add(
            ["amend", "amend", "cancel"],
            [None],
            sold + [None, requests[0]["request_id"]],
        )
        add(
            ["add_holder", "rename_holder", "drop_holder"],
            ["01", "02", *["07", "08", "09"] * 2, None],
        )
        issues = [next(ids) for _ in range(3)]
        requests += [
            request(
                issue, "capital_increase", quantity=211, symbol=symbol, choice="cash"
            )
            for issue in issues
        ]
        strangers = ["06"] * 4 if symbol == "Q" else []
        kinds = ["rights_transfer", "rights_transfer", "rights_payment"]
        moved = add(
            kinds,
            [*people, "pool"] * 3 + ["07", None, *strangers],
            issues[:1] * 8 + issues + [None],
        )
        add(["reverse"], [None], moved + issues[1:2] * 4 + sold[:1], per_kind // 2)
    return register, requests + [
        request(next(ids), "add_holder", "01", symbol="nowhere", full_name="Ava")
    ]


@pytest.fixture(scope="module")
def results(spark, data_dir, tmp_path_factory):
    """Each job's rows on the sample and, twice, on tangled requests. They run a few at a time to fill the cores."""
    register, requests = generate_conflicting_ledger(seed=1)
    folder = tmp_path_factory.mktemp("tangled")
    tangled = write_tables(
        folder, {"private_register": register, "ledger_requests": requests}
    )

    def run(job):
        again = [
            tuples(job(spark, tangled, str(folder / job.__name__))) for _ in range(2)
        ]
        return tuples(job(spark, data_dir)), *again

    with ThreadPoolExecutor(5) as pool:
        return {job: pool.submit(run, job) for job in (ledger_daily_run, *EXPECTED)}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_on_the_sample_tables(results, data_dir, job):
    expected = EXPECTED[job](
        load(data_dir, "private_register"), load(data_dir, "ledger_requests")
    )
    assert_same_rows(results[job].result()[0], expected)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_on_tangled_requests_and_again(results, job):
    for rows in results[job].result()[1:]:
        assert_same_rows(rows, EXPECTED[job](*generate_conflicting_ledger(seed=1)))


def test_the_daily_run_on_the_sample_tables_and_twice_on_tangled_requests(
    results, data_dir
):
    sample, *tangled = results[ledger_daily_run].result()
    inputs = (
        load(data_dir, name)
        for name in ("private_register", "ledger_requests", "share_register")
    )
    assert_same_rows(sample, by_hand.run_daily_ledger(*inputs))
    for rows in tangled:
        assert_same_rows(
            rows, by_hand.run_daily_ledger(*generate_conflicting_ledger(seed=1), [])
        )


@pytest.fixture
def replayed(monkeypatch):
    """The number of requests that each lane of each wave passes to Python."""
    decide_wave, lengths = replay._decide_wave, []

    def measured(requests, *rest, **options):
        lengths.extend(
            row["count"] for row in requests.groupBy("lane").count().collect()
        )
        return decide_wave(requests, *rest, **options)

    monkeypatch.setattr(replay, "_decide_wave", measured)
    return lengths


class TestBooksTooLongForOneTask:
    LANE = 8

    @pytest.fixture(autouse=True)
    def book(self, spark, make_data, replayed):
        self.rows = generate_conflicting_ledger(seed=2, companies="P", per_kind=50)
        warehouse = Warehouse(
            spark,
            make_data(private_register=self.rows[0], ledger_requests=self.rows[1]),
        )
        self.register, self.requests = warehouse.read(PRIVATE_REGISTER), warehouse.read(
            LEDGER_REQUESTS
        )
        self.opening = materialize(holders.get_opening_balances(self.register))
        self.lengths = replayed
        yield
        assert max(self.lengths) <= self.LANE < sum(self.lengths)

    def test_transfers(self):
        decisions = transfers.decide_transfers_with_balances(
            transfers.get_transfer_requests(self.requests), self.opening, self.LANE
        )
        assert_same_rows(
            decisions.select(*jobs.DECISION_COLUMNS), by_hand.transfers(*self.rows)[0]
        )

    def test_restatements(self):
        applied = accepted(
            transfers.decide_transfers(
                transfers.get_transfer_requests(self.requests), self.opening
            )
        )
        self.lengths.clear()
        balances = transfers.daily_balances(applied, self.opening)
        decisions = restatement.decide_changes(
            self.requests, applied, balances, self.LANE
        )
        assert_same_rows(
            decisions.select(*jobs.DECISION_COLUMNS),
            by_hand.apply_restatements(*self.rows)[0],
        )

    def test_holder_edits(self):
        listed = materialize(holder_list.build_opening_list(self.register))
        edits = accepted(
            holder_list.decide_edits(self.requests, self.register, listed, self.LANE)
        )
        edited = holder_list.apply_edits_to_list(listed, edits).select(
            "symbol", "national_id", "full_name", "shares", "added"
        )
        assert_same_rows(edited, by_hand.holder_lists(*self.rows))

    def test_rights(self):
        allotments = materialize(
            rights.allocate_rights(
                holders.get_current_holders(self.register), self.requests
            )
        )
        decisions = rights.decide_movements(
            self.requests, allotments, self.register, wave_length=self.LANE
        )
        assert_same_rows(
            rights.rights_balances(allotments, decisions),
            by_hand.RightsLedger(*self.rows).ledger(),
        )


def assert_decisions_match_reference(warehouse, register, requests, **options):
    decisions = transfers.decide_transfers(
        transfers.get_transfer_requests(warehouse.read(LEDGER_REQUESTS)),
        holders.get_opening_balances(warehouse.read(PRIVATE_REGISTER)),
        **options,
    )
    expected = [row[:3] for row in by_hand.transfers(register, requests)[0]]
    assert_same_rows(decisions.select("request_id", "symbol", "status"), expected)


def test_a_holder_with_enough_cover_is_not_replayed_and_ties_no_requests_together(
    spark, make_data, replayed
):
    register = [
        make_private_holder("treasury", 100),
        *(make_private_holder(str(n), 0) for n in range(20)),
    ]
    requests = [request(n, "transfer", "treasury", str(n), 5) for n in range(20)]
    requests += [request(100 + n, "transfer", str(n), "treasury", n) for n in range(20)]
    warehouse = Warehouse(
        spark, make_data(private_register=register, ledger_requests=requests)
    )
    assert_decisions_match_reference(warehouse, register, requests)
    assert replayed == [1] * 5


def test_one_short_seller_in_most_requests_is_mostly_decided_by_sums(
    spark, make_data, replayed
):
    rng = random.Random(3)
    register = [
        make_private_holder("short", 60_000),
        *(make_private_holder(str(n), 50) for n in range(30)),
    ]
    requests = [
        request(n, "transfer", "short", str(n % 30), rng.randint(1, 100))
        for n in range(3000)
    ]
    requests[::300] = [
        request(n, "transfer", str(n % 7), "short", 3) for n in range(0, 3000, 300)
    ]
    warehouse = Warehouse(
        spark, make_data(private_register=register, ledger_requests=requests)
    )
    assert_decisions_match_reference(warehouse, register, requests, wave_length=400)
    assert max(replayed) <= 400 and sum(replayed) < len(requests) / 2


def test_a_busy_holder_is_split_into_blocks_by_one_sort(
    spark, make_data, written_plans
):
    rng = random.Random(5)
    parties = ["busy", "busy", "busy", "a", "b", "", "stranger", None]
    register = [make_private_holder(name, 400) for name in ("busy", "a", "b", "")]
    requests = [
        request(
            n,
            "transfer",
            *rng.choices(parties, k=2),
            rng.randint(0, 90),
            on=rng.randint(1, 3),
        )
        for n in range(900)
    ]
    warehouse = Warehouse(
        spark, make_data(private_register=register, ledger_requests=requests)
    )
    opening = holders.get_opening_balances(warehouse.read(PRIVATE_REGISTER))
    asked = transfers.get_transfer_requests(warehouse.read(LEDGER_REQUESTS))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        decisions = transfers.decide_transfers_with_balances(asked, opening)
        assert_same_rows(
            decisions.select(*jobs.DECISION_COLUMNS),
            by_hand.transfers(register, requests)[0],
        )
    assert sum("rangepartitioning" in plan for plan in written_plans) == 1


def test_the_pool_cannot_exercise_what_it_has_passed_on_in_a_split_book(
    spark, make_data
):
    register = [
        make_private_holder("a", 100),
        make_private_holder("b", 0),
        make_private_holder("c", 0),
    ]
    moves = [
        ("a", "pool", 10),
        ("a", "pool", 1),
        ("a", "pool", 1),
        ("pool", "b", 8),
        ("pool", "c", 1),
    ]
    requests = [request(1, "capital_increase", quantity=200, choice="cash")]
    requests += [
        request(n, "rights_transfer", *move, ref_id=1)
        for n, move in enumerate(moves, 2)
    ]
    requests += [request(9, "rights_payment", "pool", quantity=5, ref_id=1)]
    warehouse = Warehouse(
        spark, make_data(private_register=register, ledger_requests=requests)
    )
    stored = warehouse.read(PRIVATE_REGISTER)
    asked = warehouse.read(LEDGER_REQUESTS)
    allotments = materialize(
        rights.allocate_rights(holders.get_current_holders(stored), asked)
    )
    decisions = rights.decide_movements(asked, allotments, stored, wave_length=2)
    assert tuples(replay.refused(decisions).select("request_id", "status")) == [
        (9, "no_cover")
    ]


def test_a_refused_transfer_frees_shares_for_a_later_one(
    spark, make_data, warehouse_dir
):
    data = make_data(
        private_register=[make_private_holder("a", 10), make_private_holder("b", 0)],
        ledger_requests=[
            request(1, "transfer", "a", "b", 11),
            request(2, "transfer", "b", "a", 1),
            request(3, "transfer", "a", "b", 10),
            request(4, "transfer", "b", "a", 4, on=2),
        ],
    )
    jobs.apply_transfers(spark, data, warehouse_dir)
    warehouse = Warehouse(spark, data, warehouse_dir)
    assert tuples(
        warehouse.read(tables.REFUSED_TRANSFERS).select("request_id", "status")
    ) == [
        (1, "insufficient"),
        (2, "insufficient"),
    ]
    balances = warehouse.read(tables.SHARE_BALANCES).select(
        "national_id", "balance_date", "shares"
    )
    assert tuples(balances) == [
        ("a", day(1), 0),
        ("a", day(2), 4),
        ("b", day(1), 10),
        ("b", day(2), 6),
    ]
    lines = warehouse.read(tables.SHARE_STATEMENTS).select(
        "national_id", "signed_quantity"
    )
    assert tuples(lines) == [("a", -10), ("a", 4), ("b", -4), ("b", 10)]


def test_an_amendment_may_not_overdraw_a_later_day(spark, make_data, warehouse_dir):
    data = make_data(
        private_register=[
            make_private_holder("a", 10),
            make_private_holder("b", 0),
            make_private_holder("c", 0),
        ],
        ledger_requests=[
            request(1, "transfer", "a", "b", 10),
            request(2, "transfer", "b", "c", 8, on=2),
            request(3, "amend", quantity=7, ref_id=1, on=3),
            request(4, "cancel", ref_id=2, on=4),
            request(5, "amend", quantity=7, ref_id=1, on=5),
        ],
    )
    assert tuples(
        jobs.restate_transfers(spark, data, warehouse_dir).drop("symbol")
    ) == [
        (3, "overdraws", None, None),
        (4, "accepted", 10, 0),
        (5, "accepted", 3, 7),
    ]
    restated = Warehouse(spark, data, warehouse_dir).read(tables.RESTATED_BALANCES)
    assert tuples(restated.select("national_id", "balance_date", "shares")) == [
        ("a", day(1), 3),
        ("b", day(1), 7),
    ]


@pytest.fixture
def small_issue(make_data):
    return make_data(
        private_register=[
            make_private_holder("001", 5, full_name=' علی, "رضا" '),
            make_private_holder("002", 3, full_name=""),
            make_private_holder("003", 2),
        ],
        ledger_requests=[
            request(1, "capital_increase", quantity=15, choice="cash"),
            request(2, "rights_payment", "001", quantity=2, ref_id=1, amount=2000),
            request(3, "rename_holder", "003", full_name="New  Name"),
        ],
    )


def test_fractions_of_rights_are_collected(spark, small_issue):
    allotted = jobs.allocate_rights(spark, small_issue).select("national_id", "rights")
    assert tuples(allotted) == [("001", 2), ("002", 1), ("003", 1), ("99", 1)]


def test_a_new_name_reaches_the_rights_records(spark, small_issue, warehouse_dir):
    jobs.allocate_rights(spark, small_issue, warehouse_dir)
    jobs.maintain_holders(spark, small_issue, warehouse_dir)
    records = Warehouse(spark, small_issue, warehouse_dir).read(tables.ALLOTMENTS)
    assert tuples(
        records.where("national_id = '003'").select("full_name", "rights")
    ) == [("New Name", 1)]


def test_the_csv_sheet_reads_back_like_the_json_records(
    spark, small_issue, warehouse_dir
):
    sheet = jobs.rights_report_export(spark, small_issue, warehouse_dir)
    (folder,) = Path(warehouse_dir).glob("exports/*/holders_csv")
    assert tuples(read_export(spark, str(folder), "csv", sheet.schema)) == tuples(sheet)


def test_a_stopped_closing_is_finished_and_adds_shares_once(
    spark, small_issue, warehouse_dir, stop_before_commit
):
    stop_before_commit("private_register")
    with pytest.raises(InterruptedError):
        jobs.close_rights_issue(spark, small_issue, warehouse_dir)
    for _ in range(2):
        jobs.close_rights_issue(spark, small_issue, warehouse_dir)
    table = jobs.cap_table(spark, small_issue, warehouse_dir).select(
        "national_id", "snapshot_date", "shares"
    )
    assert tuples(table) == [("001", day(6), 7), ("002", day(6), 3), ("003", day(6), 2)]
    warehouse = Warehouse(spark, small_issue, warehouse_dir)
    for marked in (tables.ISSUES, tables.RIGHTS_MOVEMENTS):
        assert tuples(warehouse.read(marked).select("state")) == [("closed",)]
    sheet = jobs.rights_report_export(spark, small_issue, warehouse_dir)
    projected = sheet.select("national_id", "exercised", "projected_shares")
    assert tuples(projected) == [("001", 2, 7), ("002", 0, 3), ("003", 0, 2)]


def test_all_jobs_twice_on_one_warehouse_and_then_new_requests(
    spark, make_data, warehouse_dir, stop_before_commit
):
    given = {
        "private_register": [
            make_private_holder(*row)
            for row in (("a", 10), ("b", 10), ("gone", 0, "Q"), (None, 3))
        ]
        + [make_private_holder("q", 1, "Q")],
        "share_register": [holding(1, "code-a", 1, legal_id="a")],
    }
    requests = [
        request(1, "capital_increase", quantity=40, choice="cash"),
        request(2, "rights_payment", "a", quantity=10, ref_id=1),
        request(3, "add_holder", "c", full_name="Cy"),
        request(4, "rename_holder", "b", full_name="Bo"),
        request(5, "drop_holder", "gone", symbol="Q"),
        request(6, "transfer", "a", "b", 15),
        request(7, "transfer", "a", "c", 4, on=2),
        request(8, "rights_transfer", "b", "a", 6, ref_id=1),
    ]
    data = make_data(**given, ledger_requests=requests)
    warehouse = Warehouse(spark, data, warehouse_dir)
    in_order = (
        jobs.allocate_rights,
        jobs.maintain_holders,
        jobs.apply_transfers,
        jobs.restate_transfers,
        jobs.book_transfers,
        jobs.rights_ledger,
        jobs.close_rights_issue,
        jobs.sync_identity,
        jobs.rights_report_export,
        jobs.cap_table,
    )
    first = {job: tuples(job(spark, data, warehouse_dir)) for job in in_order}
    register = tuples(warehouse.read(PRIVATE_REGISTER))
    assert [(row[1], row[2], row[5]) for row in first[jobs.cap_table]] == [
        ("", "Holder None", 3),
        ("a", "Holder a", 16),
        ("b", "Bo", 10),
        ("c", "Cy", 4),
        ("q", "Holder q", 1),
    ]
    assert [row[3] for row in first[jobs.rights_report_export]] == ["Holder a", "Bo"]
    # The holder list shows the current shares, which the first round has changed since it was taken.
    held = {row[1]: row[5] for row in first[jobs.cap_table]}
    first[jobs.maintain_holders] = [
        (*row[:3], held[row[1]], row[4]) for row in first[jobs.maintain_holders]
    ]
    for job in in_order:
        assert tuples(job(spark, data, warehouse_dir)) == first[job]
        assert tuples(warehouse.read(PRIVATE_REGISTER)) == register

    requests += [
        request(9, "amend", quantity=1, ref_id=7, on=7),
        request(10, "transfer", "a", "b", 16, on=8),
    ]
    requests += [
        request(11, "reverse", ref_id=8, on=8),
        request(12, "amend", quantity=11, ref_id=7, on=9),
    ]
    data = make_data(**given, ledger_requests=requests)
    stop_before_commit("private_register")
    with pytest.raises(InterruptedError):
        ledger_daily_run(spark, data, warehouse_dir)
    summary = ledger_daily_run(spark, data, warehouse_dir).where("national_id = 'a'")
    assert tuples(summary) == [("P", "a", "Holder a", 10, -17, 10, 3, "closed", True)]
    history = (
        warehouse.read(PRIVATE_REGISTER)
        .where("exchange_code = 'code-a'")
        .select("snapshot_date", "shares")
    )
    assert tuples(history) == [(day(-100), 10), (day(2), 9), (day(6), 19), (day(8), 3)]
    assert tuples(warehouse.read(tables.RIGHTS_BALANCES).select("remaining")) == [
        (0,),
        (0,),
        (10,),
    ]


def test_reading_the_booked_snapshots_neither_shuffles_nor_sums_them(spark, make_data):
    register = [
        make_private_holder("a", 10),
        make_private_holder("b", 0),
        make_private_holder(None, 3),
    ]
    data = make_data(
        private_register=register, ledger_requests=[request(1, "transfer", "a", "b", 4)]
    )
    booked = jobs.book_transfers(spark, data).select(
        "snapshot_date", "national_id", "shares", "total_shares"
    )
    plan = booked._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "Aggregate" not in plan
    assert tuples(booked) == [(day(1), "a", 6, 13), (day(1), "b", 4, 13)]


def test_only_first_sign_ins_and_last_ballots_count(spark, make_data, warehouse_dir):
    sign_ins = [
        request(n, "attend", party, quantity=q)
        for n, party, q in ((1, "a", 60), (2, "b", 30), (3, "c", 10), (4, "b", 99))
    ]
    ballots = [
        request(n, "vote", party, choice=c)
        for n, party, c in ((5, "a", "Y"), (6, "a", "X"), (7, "b", "Y"), (8, "z", "Y"))
    ]
    data = make_data(ledger_requests=sign_ins + ballots)
    assert tuples(jobs.vote_tally(spark, data).drop("symbol")) == [
        (0, None, 10, "void"),
        (1, "X", 60, "elected"),
        (2, "Y", 30, "alternate"),
    ]
    jobs.meeting_attendance(spark, data, warehouse_dir)
    refused = Warehouse(spark, data, warehouse_dir).read(tables.REFUSED_SIGN_INS)
    assert tuples(refused.select("request_id", "status")) == [(4, "second_sign_in")]


def test_the_notice_template_is_a_parameter(spark, make_data):
    data = make_data(
        private_register=[make_private_holder("a", 1, phone=" ۰۰۰۱ ", full_name="{n}")]
    )
    contacts = jobs.contact_list(spark, data, template="Dear {name}, you hold {n}.")
    assert tuples(contacts.select("phone", "notice")) == [
        ("0001", "Dear {n}, you hold 1.")
    ]


class TestProtection:
    # Keys made up for the test.
    KEY, WRONG_KEY = b"test-key-0123456", b"test-key-6543210"

    def test_the_sample_register_survives_a_trip_through_the_tokens(
        self, spark, data_dir
    ):
        columns = [
            "symbol",
            "snapshot_date",
            "shares",
            "national_id",
            "full_name",
            "phone",
        ]
        expected = [
            tuple(row[name] for name in columns)
            for row in load(data_dir, "private_register")
        ]
        assert_same_rows(
            jobs.protect_holder_data(spark, data_dir).select(*columns), expected
        )

    def test_nothing_readable_is_stored_or_planned(
        self, spark, make_data, warehouse_dir
    ):
        rows = [
            make_private_holder("007", 1, phone="00012345678"),
            make_private_holder(None, 2, phone="", full_name="ن" * 200),
        ]
        data = make_data(private_register=rows)
        shown = jobs.protect_holder_data(spark, data, warehouse_dir, key=self.KEY)
        assert tuples(
            shown.select("shares", isnull("id_token"), "phone", "phone_masked")
        ) == [
            (1, False, "00012345678", "000xxxxx678"),
            (2, True, "", "xxxxx"),
        ]
        assert self.KEY.hex() not in shown._jdf.queryExecution().toString().lower()
        stored = Warehouse(spark, data, warehouse_dir).read(tables.PROTECTED_REGISTER)
        assert not set(stored.columns) & set(privacy.TOKEN_COLUMNS)
        altered = stored.withColumn(
            "name_token", concat(lit("AAAA"), substr("name_token", lit(5)))
        )
        for revealed in (
            privacy.decrypt_pii(stored, self.WRONG_KEY),
            privacy.decrypt_pii(altered, self.KEY),
        ):
            assert tuples(revealed.select("full_name")) == [(None,), (None,)]

    def test_a_lasting_copy_needs_a_key(self, spark, data_dir, warehouse_dir):
        with pytest.raises(ValueError, match="key"):
            jobs.protect_holder_data(spark, data_dir, warehouse_dir)
