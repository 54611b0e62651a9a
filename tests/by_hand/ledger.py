"""Reference implementations of the ledgers, processing requests sequentially."""

import re
from collections import Counter, defaultdict

from tests.by_hand.basics import group_rows


def deduplicate_and_sort_requests(requests, *kinds):
    by_id = {
        request["request_id"]: request
        for request in requests
        if request["kind"] in kinds
    }
    return [
        defaultdict(lambda: None, r)
        for r in sorted(
            by_id.values(), key=lambda r: (r["requested_at"], r["request_id"])
        )
    ]


def get_current_holders(register):
    holders = {}
    for symbol, rows in group_rows(register, "symbol").items():
        latest_date = max(row["snapshot_date"] for row in rows)
        for row in sorted(rows, key=lambda row: (-row["shares"], row["full_name"])):
            if row["snapshot_date"] == latest_date and row["national_id"] is not None:
                holders.setdefault((symbol, row["national_id"]), row)
    return holders


def transfers(register, requests):
    """Apply transfer requests and return the decisions, accepted transfers by ID, and closing balances."""
    shares = {
        holder: row["shares"] for holder, row in get_current_holders(register).items()
    }
    decisions, log = [], {}
    for r in deduplicate_and_sort_requests(requests, "transfer"):
        seller = (r["symbol"], r["party"])
        buyer = (r["symbol"], r["counterparty"])
        if (r["quantity"] or 0) <= 0:
            outcome = "bad_quantity", None, None
        elif seller not in shares or buyer not in shares:
            outcome = "unknown_party", None, None
        elif shares[seller] < r["quantity"]:
            outcome = "insufficient", None, None
        else:
            shares[seller] -= r["quantity"]
            shares[buyer] += r["quantity"]
            log[r["request_id"]] = r
            outcome = "accepted", shares[seller], shares[buyer]
        decisions.append((r["request_id"], r["symbol"], *outcome))
    return decisions, log, shares


def statements(register, requests):
    holders = get_current_holders(register)
    for t in transfers(register, requests)[1].values():
        price = None if t["amount"] is None else t["amount"] // t["quantity"]
        for party, counterparty, sign in (
            (t["party"], t["counterparty"], -1),
            (t["counterparty"], t["party"], 1),
        ):
            line = (
                t["request_id"],
                t["requested_at"],
                sign * t["quantity"],
                price,
                t["amount"],
            )
            yield t["symbol"], party, *line, counterparty, holders[
                t["symbol"], counterparty
            ]["full_name"]


def apply_restatements(register, requests):
    """Apply amendments and cancellations, and return the decisions and the final transfer log."""
    holders, log, decisions = (
        get_current_holders(register),
        transfers(register, requests)[1],
        [],
    )

    def get_daily_balances(candidate_log, symbol, party, start_date):
        party_transfers = [
            t
            for t in candidate_log.values()
            if t["symbol"] == symbol and party in (t["party"], t["counterparty"])
        ]
        days = sorted(
            {start_date}
            | {max(t["requested_at"].date(), start_date) for t in party_transfers}
        )
        return [
            holders[symbol, party]["shares"]
            + sum(
                t["quantity"] * ((t["counterparty"] == party) - (t["party"] == party))
                for t in party_transfers
                if t["requested_at"].date() <= day
            )
            for day in days
        ]

    for r in deduplicate_and_sort_requests(requests, "amend", "cancel"):
        target = log.get(r["ref_id"])
        if target is None or target["symbol"] != r["symbol"]:
            outcome = "unknown_transfer", None, None
        elif r["kind"] == "amend" and (r["quantity"] or 0) <= 0:
            outcome = "bad_quantity", None, None
        else:
            candidate_log = {
                key: transfer for key, transfer in log.items() if key != r["ref_id"]
            }
            if r["kind"] == "amend":
                candidate_log[r["ref_id"]] = target | {"quantity": r["quantity"]}
            seller_balances, buyer_balances = (
                get_daily_balances(
                    candidate_log,
                    r["symbol"],
                    target[side],
                    target["requested_at"].date(),
                )
                for side in ("party", "counterparty")
            )
            if min(seller_balances + buyer_balances) < 0:
                outcome = "overdraws", None, None
            else:
                log, outcome = candidate_log, (
                    "accepted",
                    seller_balances[-1],
                    buyer_balances[-1],
                )
        decisions.append((r["request_id"], r["symbol"], *outcome))
    return decisions, log


def holder_lists(register, requests):
    def normalize_spaces(name):
        return re.sub(" +", " ", name or "").strip(" ")

    by_symbol = {row["symbol"]: {} for row in register}
    for (symbol, national_id), row in get_current_holders(register).items():
        by_symbol[symbol][national_id] = [
            normalize_spaces(row["full_name"]),
            row["shares"],
            False,
        ]
    protected = {
        (row["symbol"], row["national_id"]) for row in register if row["shares"] > 0
    }
    protected |= {
        (r["symbol"], r[side])
        for r in deduplicate_and_sort_requests(requests, "transfer")
        for side in ("party", "counterparty")
    }
    for r in deduplicate_and_sort_requests(
        requests, "add_holder", "rename_holder", "drop_holder"
    ):
        holders, party, name = (
            by_symbol.get(r["symbol"]),
            r["party"],
            normalize_spaces(r["full_name"]),
        )
        if holders is None or party is None:
            continue
        if r["kind"] == "drop_holder" and (r["symbol"], party) not in protected:
            holders.pop(party, None)
        elif r["kind"] == "rename_holder" and name and party in holders:
            holders[party][0] = name
        elif (
            r["kind"] == "add_holder"
            and name
            and party not in holders
            and all(name != e[0] for e in holders.values())
        ):
            holders[party] = [name, 0, True]
    return [
        (symbol, party, *entry)
        for symbol, holders in by_symbol.items()
        for party, entry in holders.items()
    ]


class RightsLedger:
    """State of all rights issues after applying every rights request."""

    def __init__(self, register, requests):
        self.holders = get_current_holders(register)
        self.live = {}
        self.allotted = {}
        self.standing = {}
        for r in deduplicate_and_sort_requests(requests, "capital_increase"):
            shares = {
                party: row["shares"]
                for (symbol, party), row in self.holders.items()
                if symbol == r["symbol"]
            }
            total = sum(shares.values())
            if r["choice"] == "cash" and 0 < total < (r["quantity"] or 0):
                rights = Counter(
                    {
                        party: holding * (r["quantity"] - total) // total
                        for party, holding in shares.items()
                    }
                )
                rights["99"] += r["quantity"] - total - rights.total()
                self.live[r["request_id"]], self.allotted[r["request_id"]] = (
                    r["symbol"],
                    rights,
                )
        holder_keys = {
            (row["symbol"], row["national_id"])
            for row in register
            if row["national_id"] is not None
        }
        for r in deduplicate_and_sort_requests(
            requests, "rights_transfer", "rights_payment", "reverse"
        ):
            if r["kind"] == "reverse":
                self._reverse(r)
            elif self.live.get(r["ref_id"]) == r["symbol"] and (r["quantity"] or 0) > 0:
                has_enough_rights = (
                    self.balance(r["ref_id"], r["party"])[-1] >= r["quantity"]
                )
                is_valid_recipient = (
                    r["counterparty"] in ("pool", "99")
                    or (r["symbol"], r["counterparty"]) in holder_keys
                )
                if (
                    has_enough_rights
                    if r["kind"] == "rights_payment"
                    else is_valid_recipient
                    and (has_enough_rights or r["party"] == "pool")
                ):
                    self.standing[r["request_id"]] = r

    def _reverse(self, request):
        if self.live.get(request["ref_id"]) == request["symbol"]:
            del self.live[request["ref_id"]]
        elif (
            request["ref_id"] in self.standing
            and self.standing[request["ref_id"]]["symbol"] == request["symbol"]
        ):
            target = self.standing.pop(request["ref_id"])
            if target["kind"] == "rights_transfer" and target["counterparty"] != "pool":
                if self.balance(target["ref_id"], target["counterparty"])[-1] < 0:
                    self.standing[request["ref_id"]] = target

    def _movements(self, issue, kind, side, party):
        return [
            m
            for m in self.standing.values()
            if (m["ref_id"], m["kind"], m[side]) == (issue, kind, party)
        ]

    def balance(self, issue, party):
        transferred_in, transferred_out, exercised = (
            sum(m["quantity"] for m in self._movements(issue, kind, side, party))
            for kind, side in (
                ("rights_transfer", "counterparty"),
                ("rights_transfer", "party"),
                ("rights_payment", "party"),
            )
        )
        allotted = self.allotted[issue][party]
        return (
            allotted,
            transferred_in,
            transferred_out,
            exercised,
            allotted + transferred_in - transferred_out - exercised,
        )

    def parties(self, issue):
        movements = [m for m in self.standing.values() if m["ref_id"] == issue]
        buyers = {
            m["counterparty"] for m in movements if m["kind"] == "rights_transfer"
        }
        return set(self.allotted[issue]) | {m["party"] for m in movements} | buyers

    def ledger(self):
        return [
            (i, party, symbol, *self.balance(i, party))
            for i, symbol in self.live.items()
            for party in self.parties(i)
        ]

    def sheet(self):
        for issue, party, symbol, *_, exercised, remaining in self.ledger():
            if party not in ("99", "pool"):
                holder = self.holders.get(
                    (symbol, party), {"full_name": None, "shares": 0}
                )
                payments = [
                    m["amount"] or 0
                    for m in self._movements(issue, "rights_payment", "party", party)
                ]
                totals = (
                    remaining,
                    exercised,
                    len(payments),
                    sum(payments),
                    holder["shares"] + exercised,
                )
                link = f"https://portal.example/rights/{symbol}/{party}"
                yield issue, party, symbol, holder["full_name"], holder[
                    "shares"
                ], *totals, link

    def closings(self):
        for symbol, issue in {
            symbol: issue for issue, symbol in self.live.items()
        }.items():
            shares_before = {
                party: row["shares"]
                for (company, party), row in self.holders.items()
                if company == symbol
            }
            if unmatched := self.parties(issue) - set(shares_before) - {"99", "pool"}:
                yield from (
                    (symbol, party, issue, "unmatched", None, None, None)
                    for party in unmatched
                )
                continue
            shares_after = {
                party: shares + self.balance(issue, party)[3]
                for party, shares in shares_before.items()
            }
            for party, shares in shares_after.items():
                pct = shares * 10_000 // sum(shares_after.values()) / 100
                yield symbol, party, issue, "closed", shares_before[party], shares, pct


def bookings(register, requests):
    """Yield one row per holder for each booked snapshot, including the snapshot's total shares."""
    holders = get_current_holders(register)
    log = apply_restatements(register, requests)[1]
    for symbol, symbol_transfers in group_rows(
        list(transfers(register, requests)[1].values()), "symbol"
    ).items():
        latest_date = max(
            row["snapshot_date"] for row in register if row["symbol"] == symbol
        )
        base_snapshot = [
            row
            for row in register
            if (row["symbol"], row["snapshot_date"]) == (symbol, latest_date)
        ]
        null_id_shares = {
            tuple(row.values()): row["shares"]
            for row in base_snapshot
            if row["national_id"] is None
        }
        for day in {
            max(t["requested_at"].date(), latest_date) for t in symbol_transfers
        }:
            shares = {
                party: row["shares"]
                for (company, party), row in holders.items()
                if company == symbol
            }
            for t in log.values():
                if t["symbol"] == symbol and t["requested_at"].date() <= day:
                    shares[t["party"]] -= t["quantity"]
                    shares[t["counterparty"]] += t["quantity"]
            total = sum(shares.values()) + sum(null_id_shares.values())
            for party, holding in shares.items():
                yield symbol, day, party, holders[symbol, party][
                    "full_name"
                ], holding, total


def run_daily_ledger(register, requests, exchange_register):
    """Yield each holder's position after holder updates, transfers, restatements and rights issue closings."""
    holder_rows = holder_lists(register, requests)
    rights_ledger = RightsLedger(register, requests)
    updated_register = [
        dict(
            zip(("symbol", "national_id", "full_name", "shares"), row), snapshot_date=0
        )
        for row in holder_rows
    ]
    net_transfers = Counter()
    holders_by_symbol = group_rows(updated_register, "symbol")
    for t in apply_restatements(updated_register, requests)[1].values():
        net_transfers[t["symbol"], t["party"]] -= t["quantity"]
        net_transfers[t["symbol"], t["counterparty"]] += t["quantity"]
    issues = {symbol: issue for issue, symbol in rights_ledger.live.items()}
    states = {}
    for symbol, issue in issues.items():
        unmatched = (
            rights_ledger.parties(issue)
            - {row["national_id"] for row in holders_by_symbol[symbol]}
            - {"99", "pool"}
        )
        states[symbol] = "unmatched" if unmatched else "closed"
    registered_ids = {
        row["legal_id"].rjust(10, "0")
        for row in exchange_register
        if row["legal_id"] is not None
    }
    for symbol, party, name, opening_shares, _ in holder_rows:
        exercised = (
            rights_ledger.balance(issues[symbol], party)[3]
            if states.get(symbol) == "closed"
            else 0
        )
        quantities = opening_shares, net_transfers[symbol, party], exercised
        yield symbol, party, name, *quantities, sum(quantities), states.get(
            symbol, "none"
        ), party.rjust(10, "0") in registered_ids
