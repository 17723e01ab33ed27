"""The payout method replayed in plain Python, hour by hour, for comparison with the reports.

Every balance is summed up from the start for each holder and hour; only the
supply of days without a snapshot comes from the statement that the tests
compare the rebuilt snapshots with.
"""

from __future__ import annotations

import datetime as dt
import math
from bisect import bisect_right
from collections import defaultdict
from functools import cached_property

import duckdb

from accrualkit.plans.plain_sql import plain_sql
from tests.compare import duck_tables

HOUR, DAY, WEEK = dt.timedelta(hours=1), dt.timedelta(days=1), dt.timedelta(days=7)
START, END = dt.datetime(2026, 1, 19), dt.datetime(2026, 4, 13)
HOURS = [START + i * HOUR for i in range(int((END - START) / HOUR))]
MONDAYS = [START + i * WEEK for i in range(12)]
CONTRACT = bytes.fromhex("5e1f0c2a9b7d4e3f8a6c1b0d2e4f6a8c9b7d5e3f")
SETTER = bytes.fromhex("29ae8114") + b"ssr" + bytes(29)


def cents(x):
    """Rounded half away from zero to two places, by the shortest decimal form of the number."""
    return None if x is None else float(math.copysign(round(abs(x) * 100 + 1e-7), x) / 100)


def total(values):
    known = [v for v in values if v is not None]
    return math.fsum(known) if known else None


def mean(values):
    known = [v for v in values if v is not None]
    return math.fsum(known) / len(known) if known else None


def minus(a, b):
    return None if a is None or b is None else a - b


def percent(part, whole):
    return None if part is None or not whole else 100 * part / whole


def monday(t):
    return (t - dt.timedelta(days=t.weekday())).date()


def by(rows, *keys):
    out = defaultdict(list)
    for r in rows:
        out[tuple(r[k] for k in keys)].append(r)
    return out


class Replay:
    """Reports over one folder of tables, each a list of rows as dictionaries."""

    def __init__(self, folder: str) -> None:
        self.folder = folder
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        read = lambda columns, table, where="true": con.execute(
            f"SELECT DISTINCT {columns} FROM read_parquet('{folder}/{table}.parquet') WHERE {where}"
        ).fetchall()
        key = "tx_id, outer_instruction_index, inner_instruction_index"
        self.transfers = read(f"{key}, timezone('UTC', block_time), from_owner, to_owner, amount", "token_transfers", "token_symbol = 'USDS'")
        self.snapshots = read("day, address, token_account, balance", "balance_snapshots", "token_symbol = 'USDS'")
        self.calls = read("timezone('UTC', block_time), to_address, input, success", "contract_calls")
        self.wallets = dict(read("lookup_address, partner", "partner_wallets"))
        self.former = read("lookup_address, tracked_from, tracked_until", "former_partner_wallets")
        self.bonuses = dict(read("partner, weekly_bonus", "partner_bonuses"))
        self.ledger = read("tx_id, payment_id, week_start, partner, paid_amount", "payout_ledger")

    # -- rates ----------------------------------------------------------------
    @cached_property
    def rate_calls(self):
        """(time, yield) of every valid call, the higher rate last."""
        found = [
            (t, int.from_bytes(data[36:68])) for t, to, data, ok in self.calls
            if ok and to == CONTRACT and data[:36] == SETTER and len(data) >= 68 and dt.datetime(2024, 9, 1) <= t <= END
        ]
        return [(t, (float(rate) / 1e27) ** 31536000 - 1) for t, rate in sorted(found)]

    def in_force(self, steps):
        times = [t for t, _ in steps]
        at = [bisect_right(times, h) - 1 for h in HOURS]
        return {h: steps[i] if i >= 0 else (None, None) for h, i in zip(HOURS, at, strict=True)}

    def rate_steps(self, until=END):
        """(time, yield) of the last call of each day."""
        return sorted({t.date(): (t, apy) for t, apy in self.rate_calls if t <= until}.values())

    @cached_property
    def hourly_rate(self):
        return self.in_force(self.rate_steps())

    # -- balances -------------------------------------------------------------
    def balances(self, holders, reanchor=()):
        """{holder: {hour: balance}} for a table of addresses and their holders, opened again at some Mondays."""
        opening = defaultdict(float)
        for day, address, _, balance in self.snapshots:
            opening[day, holders.get(address)] += balance
        flows = defaultdict(list)
        for _, _, _, t, source, target, amount in self.transfers:
            a, b = holders.get(source), holders.get(target)
            if a != b and START <= t < END:
                flows[a].append((t, -amount))
                flows[b].append((t, amount))
        out = {}
        for holder in set(holders.values()):
            moves, at = sorted(flows[holder]), 0
            balance, out[holder] = opening[(START - DAY).date(), holder], {}
            for h in HOURS:
                if h in reanchor:
                    balance = opening[(h - DAY).date(), holder]
                    while at < len(moves) and moves[at][0] < h:
                        at += 1
                while at < len(moves) and moves[at][0] <= h:
                    balance += moves[at][1]
                    at += 1
                out[holder][h] = balance
        return out

    @cached_property
    def supply(self):
        days = defaultdict(float)
        for day, _, _, balance in self.snapshots:
            days[day] += balance
        return days

    def with_residual(self, partners, taken=None):
        def rest(h):
            if h.date() not in self.supply:
                return None
            return max(0.0, self.supply[h.date()] - sum(b[h] for b in partners.values()) - (taken or {}).get(h, 0.0))

        return partners | {"residual": {h: rest(h) for h in HOURS}}

    @cached_property
    def partners(self):
        return self.balances(self.wallets)

    @cached_property
    def holders(self):
        return self.with_residual(self.partners)

    @staticmethod
    def accrued(balance, apy):
        return None if balance is None or apy is None else balance * apy / 8760

    def weekly(self, holders, rates=None):
        """(monday, holder, mean balance, accrual), unrounded."""
        rates = rates or self.hourly_rate
        for m in MONDAYS:
            hours = HOURS[HOURS.index(m) :][:168]
            for name, b in holders.items():
                yield m.date(), name, mean(b[h] for h in hours), total(self.accrued(b[h], rates[h][1]) for h in hours)

    def history(self, holders, rates=None):
        rows = []
        for week, name, balance, boost in self.weekly(holders, rates):
            bonus = self.bonuses.get(name, 0.0)
            paid = None if boost is None else cents(boost + bonus)
            rows.append(dict(week_start=week, partner=name, avg_balance=cents(balance), boost=cents(boost), bonus=cents(bonus), total_boost=paid))
        return rows

    # -- reports --------------------------------------------------------------
    @cached_property
    def boost_weekly_history(self):
        return self.history(self.holders)

    def boost_weekly_history_all_changes(self):
        return self.history(self.holders, self.in_force(self.rate_calls))

    def boost_weekly_history_reanchored(self):
        return self.history(self.with_residual(self.balances(self.wallets, reanchor=MONDAYS)))

    def boost_history_by_address(self):
        own = self.balances({a: a for a in self.wallets})
        return [
            dict(week_start=w, lookup_address=a, partner=self.wallets[a], avg_balance=cents(b), boost=cents(x))
            for w, a, b, x in self.weekly(own)
        ]

    def residual_dropped_partner_adjustment(self):
        own = self.balances({a: a for a, _, _ in self.former if a not in self.wallets})
        taken = defaultdict(float)
        for a, first, until in self.former:
            for h in HOURS:
                if a in own and first <= h.date() < until:
                    taken[h] += own[a][h]
        before, after = ({w: (b, x) for w, name, b, x in self.weekly(h) if name == "residual"} for h in (self.holders, self.with_residual(self.partners, taken)))
        rows = []
        for w, (balance, boost) in before.items():
            over = minus(cents(boost), cents(after[w][1]))
            rows.append(dict(week_start=w, avg_balance=cents(balance), adjusted_avg_balance=cents(after[w][0]), boost=cents(boost), adjusted_boost=cents(after[w][1]), overcount=cents(over)))
        return rows

    def hour_start_parking(self):
        half, sent, returned = dt.timedelta(minutes=30), defaultdict(float), defaultdict(float)
        for _, _, _, t, source, target, amount in self.transfers:
            a, b, hour = self.wallets.get(source), self.wallets.get(target), t.replace(minute=0, second=0)
            if b and not a and source is not None:
                for h in (hour, hour + HOUR):
                    if h - half < t <= h:
                        sent[b, h, source] += amount
            if a and not b and target is not None and hour < t <= hour + half:
                returned[a, hour, target] += amount
        rows = []
        for (name, h, wallet), amount in sent.items():
            parked = round(min(amount, returned[name, h, wallet]) * 1e6)
            if parked > 0 and START <= h < END:
                rows.append(dict(partner=name, hr=h, wallet=wallet, parked_raw=parked, boost=self.accrued(parked / 1e6, self.hourly_rate[h][1])))
        return rows

    def partner_depositor_payouts(self):
        moves = defaultdict(list)
        for _, _, _, t, source, target, amount in self.transfers:
            a, b = self.wallets.get(source), self.wallets.get(target)
            if b and not a and source is not None:
                moves[b].append((t, source, round(amount * 1e6)))
            if a and not b and target is not None:
                moves[a].append((t, target, -round(amount * 1e6)))
        rows = []
        for name, b in self.partners.items():
            own, at, held = sorted(moves[name]), 0, defaultdict(int)
            parts, positions = defaultdict(list), defaultdict(list)
            for h in HOURS:
                while at < len(own) and own[at][0] <= h:
                    held[own[at][1]] += own[at][2]
                    at += 1
                accrued, inside = self.accrued(b[h], self.hourly_rate[h][1]), {w: x for w, x in held.items() if x > 0}
                for w, x in inside.items() or [(None, None)]:
                    share = 1 if x is None else x / sum(inside.values())
                    parts[monday(h), w].append(None if accrued is None else accrued * share)
                    positions[monday(h), w].append(x)
            for (week, w), boosts in parts.items():
                average = None if w is None else sum(positions[week, w]) / 168 / 1e6
                rows.append(dict(week_start=week, partner=name, depositor=w, avg_position=average, boost=total(boosts)))
        return rows

    def tracked_hourly_total(self):
        return [dict(hr=h, tracked_total=sum(b[h] for b in self.partners.values())) for h in HOURS]

    def rate_step_hours(self):
        steps = defaultdict(list)
        for h, step in self.hourly_rate.items():
            steps[step].append(h)
        return [dict(effective_time=t, ssr_apy=apy, hours=len(h), first_hr=h[0], last_hr=h[-1]) for (t, apy), h in steps.items() if t]

    def boost_daily_breakdown(self):
        rows = []
        for name, b in self.holders.items():
            for at in range(0, len(HOURS), 24):
                hours = HOURS[at : at + 24]
                known = [b[h] for h in hours if b[h] is not None]
                boost = total(self.accrued(b[h], self.hourly_rate[h][1]) for h in hours)
                rows.append(dict(day=hours[0].date(), partner=name, hours=len(known), avg_balance=mean(known), boost=boost))
        return rows

    def boost_week_over_week(self):
        before = {(r["week_start"], r["partner"]): r for r in self.boost_weekly_history}
        rows = []
        for (week, name), r in before.items():
            last = before.get((week - WEEK, name), {})
            change = minus(r["total_boost"], last.get("total_boost"))
            rows.append(dict(week_start=week, partner=name, total_boost=r["total_boost"], prev_total_boost=last.get("total_boost"), change=change,
                             change_pct=percent(change, last.get("total_boost")), avg_balance=r["avg_balance"],
                             balance_change=minus(r["avg_balance"], last.get("avg_balance"))))
        return rows

    @cached_property
    def payments(self):
        """(week, payee as written, amount), the first record of each transaction."""
        first = {}
        for tx, number, *payment in sorted(self.ledger, key=lambda r: r[1]):
            first.setdefault(tx, payment)
        return list(first.values())

    @cached_property
    def boost_payout_backtest(self):
        paid = defaultdict(list)
        for week, name, amount in self.payments:
            if MONDAYS[0].date() <= week <= MONDAYS[-1].date():
                paid[week, name.strip().lower()].append(amount)
        computed = {(r["week_start"], r["partner"]): r["total_boost"] for r in self.boost_weekly_history}
        rows = []
        for week, name in {*paid, *computed}:
            c, p = computed.get((week, name)), total(paid.get((week, name), []))
            rows.append(dict(week_start=week, partner=name, computed=c, paid=p, delta=minus(c, p), delta_pct=percent(minus(c, p), p)))
        return rows

    def backtest_method_comparison(self):
        rebuilt = duck_tables(self.folder).sql(f"SELECT day, sum(balance) FROM ({plain_sql('snapshot_gap_backfill')}) WHERE token_symbol = 'USDS' GROUP BY day")
        supply = self.supply | dict(rebuilt.fetchall())
        before, self.supply = self.supply, supply
        rebuilt = self.history(self.with_residual(self.partners))
        self.supply = before
        bonus = lambda name: self.bonuses.get(name, 0.0)
        payouts = {name: {(r["week_start"], r["partner"]): r["total_boost"] for r in rows} for name, rows in {
            "hourly": self.boost_weekly_history, "exact_balance": [], "all_rate_changes": self.boost_weekly_history_all_changes(),
            "reanchored": self.boost_weekly_history_reanchored(), "rebuilt_days": [r for r in rebuilt if r["partner"] == "residual"],
        }.items()}
        for r in self.sampling_error_weekly():
            exact = r["exact_boost"]
            payouts["exact_balance"][r["week_start"], r["partner"]] = None if exact is None else cents(exact + bonus(r["partner"]))
        adjusted = ((r["week_start"], r["adjusted_boost"]) for r in self.residual_dropped_partner_adjustment())
        payouts["without_former"] = {(w, "residual"): None if x is None else cents(x + bonus("residual")) for w, x in adjusted}
        rows = []
        for r in self.boost_payout_backtest:
            if r["computed"] is not None and r["paid"] is not None:
                own = {name: found.get((r["week_start"], r["partner"])) for name, found in payouts.items()}
                off = {name: cents(abs(x - r["paid"])) for name, x in own.items() if x is not None}
                rows.append(dict(week_start=r["week_start"], partner=r["partner"], paid=r["paid"], **own, closest=min(off, key=off.get)))
        return rows

    def boost_weekly_total_vs_paid(self):
        rows = []
        for (week,), own in by(self.boost_weekly_history, "week_start").items():
            c, p = total(r["total_boost"] for r in own), total(a for w, _, a in self.payments if w == week)
            rows.append(dict(week_start=week, computed=c, paid=p, delta=minus(c, p), delta_pct=percent(minus(c, p), p)))
        return rows

    def backtest_accuracy_summary(self):
        rows = []
        for (name,), own in by(self.boost_payout_backtest, "partner").items():
            off = [abs(r["delta_pct"]) for r in own if r["delta_pct"] is not None]
            rows.append(dict(partner=name, weeks_compared=len(off), mean_abs_pct=mean(off), max_abs_pct=max(off, default=None),
                             within_half_pct=sum(x <= 0.5 for x in off), within_two_pct=sum(x <= 2 for x in off),
                             weeks_unpaid=sum(r["computed"] is not None and r["paid"] is None for r in own),
                             weeks_not_computed=sum(r["paid"] is not None and r["computed"] is None for r in own)))
        return rows

    def partner_payout_statement(self):
        rows = []
        for (name,), own in by(self.boost_payout_backtest, "partner").items():
            c, p = (total(r[x] for r in own) or 0.0 for x in ("computed", "paid"))
            rows.append(dict(partner=name, weeks=len(own), computed_total=c, paid_total=p, outstanding=c - p))
        return rows

    def payout_release(self):
        paid = defaultdict(list)
        for week, name, amount in self.payments:
            paid[week, name.strip().lower()].append(amount)
        sampled = {(r["week_start"], r["partner"]): r["boost_diff_pct"] for r in self.sampling_error_weekly()}
        snapshot = defaultdict(float)
        for day, address, _, balance in self.snapshots:
            snapshot[day, self.wallets.get(address)] += balance
        steps = self.partner_steps()

        def drifted(week, name):
            for day in (week + dt.timedelta(days=i) for i in range(7)):
                midnight = dt.datetime(day.year, day.month, day.day) + DAY
                off = abs([b for t, b, _ in steps[name] if t < midnight][-1] - snapshot[day, name])
                if day in self.supply and off > 0.05 and off > 0.02 * abs(snapshot[day, name]):
                    return True
            return False

        rows = []
        for r in self.boost_weekly_history:
            week, name = r["week_start"], r["partner"]
            own = [h for h in HOURS if monday(h) == week]
            missing = sum(self.accrued(self.holders[name][h], self.hourly_rate[h][1]) is None for h in own)
            off = sampled.get((week, name))
            held = "missing hours" if missing else "drift" if name in steps and drifted(week, name) else "volatile" if abs(off or 0) > 2 else None
            already = total(paid.get((week, name), [])) or 0.0
            rows.append(dict(week_start=week, partner=name, computed=r["total_boost"], paid=already, due=cents(minus(r["total_boost"], already)),
                             hours_missing=missing, sampling_diff_pct=None if off is None else round(off, 4), held_for=held))
        return rows

    def unpaid_partner_weeks(self):
        paid = {(week, name.strip().lower()) for _, _, week, name, _ in self.ledger}
        rows = [dict(week_start=r["week_start"], partner=r["partner"], computed=r["total_boost"]) for r in self.boost_weekly_history]
        return [r for r in rows if (r["computed"] or 0) > 0 and (r["week_start"], r["partner"]) not in paid]

    def partner_balance_volatility_weekly(self):
        rows = []
        for name, b in self.partners.items():
            for m in MONDAYS:
                own = [b[h] for h in HOURS[HOURS.index(m) :][:168]]
                middle = mean(own)
                rows.append(dict(partner=name, week_start=m.date(), mean_balance=middle, min_balance=min(own), max_balance=max(own),
                                 stddev=mean((x - middle) ** 2 for x in own) ** 0.5, range_pct=percent(max(own) - min(own), middle)))
        return rows

    def partner_steps(self):
        """{partner: [(time, balance from then on, flows)]} for every second with a flow."""
        moves = defaultdict(lambda: defaultdict(list))
        for _, _, _, t, source, target, amount in self.transfers:
            a, b = self.wallets.get(source), self.wallets.get(target)
            if START <= t < END:
                for name in {a, b} - {None}:
                    moves[name][t].append(0.0 if a == b else amount if name == b else -amount)
        opening = defaultdict(float)
        for day, address, _, balance in self.snapshots:
            if day == (START - DAY).date():
                opening[self.wallets.get(address)] += balance
        out = {}
        for name in self.partners:
            balance, out[name] = opening[name], [(START, opening[name], 0)]
            for t in sorted(moves[name]):
                balance += sum(moves[name][t])
                out[name].append((t, balance, len(moves[name][t])))
        return out

    def sampling_error_weekly(self):
        exact = defaultdict(lambda: [0.0, 0.0])
        for name, steps in self.partner_steps().items():
            for (t, balance, _), after in zip(steps, [*(s[0] for s in steps[1:]), END], strict=True):
                while t < after:
                    stop = min(after, t.replace(minute=0, second=0) + HOUR)
                    apy, seconds = self.hourly_rate[t.replace(minute=0, second=0)][1], (stop - t).total_seconds()
                    exact[monday(t), name][0] += balance * seconds / 604800
                    exact[monday(t), name][1] += math.nan if apy is None else balance * apy * seconds / 31536000
                    t = stop
        rows = []
        for week, name, balance, boost in self.weekly(self.partners):
            twap, accrual = exact[week, name]
            accrual = None if math.isnan(accrual) else accrual
            rows.append(dict(week_start=week, partner=name, sampled_avg=balance, twap=twap, sampled_boost=boost, exact_boost=accrual,
                             boost_diff_pct=percent(minus(boost, accrual), accrual)))
        return rows

    def intra_hour_balance_swing(self):
        rows = []
        for name, steps in self.partner_steps().items():
            inside = defaultdict(list)
            for t, balance, flows in steps[1:]:
                if t.minute or t.second:
                    inside[t.replace(minute=0, second=0)].append((balance, flows))
            for h, own in inside.items():
                sample = self.partners[name][h]
                low, high = min(sample, *(b for b, _ in own)), max(sample, *(b for b, _ in own))
                rows.append(dict(partner=name, hr=h, sample=sample, min_balance=low, max_balance=high, swing=high - low, transfers=sum(n for _, n in own)))
        return rows

    def current_week_boost_stream(self):
        rows = []
        final = {name: {h: b for h, b in own.items()} for name, own in self.balances(self.wallets, reanchor=MONDAYS).items()}
        for week, name, balance, boost in self.weekly(final):
            if week == MONDAYS[-1].date():
                bonus = self.bonuses.get(name, 0.0)
                rows.append(dict(partner=name, hours=168, avg_balance=cents(balance), boost=cents(boost), bonus=cents(bonus), total=None if boost is None else cents(boost + bonus)))
        return rows

    def boost_by_rate_step(self):
        rows = []
        for name, b in self.holders.items():
            steps = defaultdict(list)
            for h in HOURS:
                steps[self.hourly_rate[h]].append(b[h])
            rows += [dict(effective_time=t, ssr_apy=apy, partner=name, hours=len(own), avg_balance=mean(own), boost=total(self.accrued(x, apy) for x in own))
                     for (t, apy), own in steps.items() if t]
        return rows

    def rate_change_payout_impact(self):
        steps = self.rate_steps()
        before = {t: apy for (t, _), (_, apy) in zip(steps, [(None, None), *steps], strict=False)}
        rows = []
        for name, b in self.holders.items():
            for t, apy in steps:
                own = [b[h] for h in HOURS if self.hourly_rate[h][0] == t]
                boost, old = (total(self.accrued(x, rate) for x in own) for rate in (apy, before[t]))
                rows.append(dict(effective_time=t, ssr_apy=apy, prev_apy=before[t], partner=name, hours=len(own), boost=boost,
                                 boost_at_prev_rate=old, impact=minus(boost, old)))
        return [r for r in rows if r["hours"]]

    def current_week_projection(self):
        now, week = dt.datetime(2026, 4, 12, 13, 30), MONDAYS[-1]
        hours = [h for h in HOURS if week <= h and h + HOUR <= now]
        partners = self.balances(self.wallets, reanchor=[week - WEEK])
        newest = self.supply[max(d for d in self.supply if d <= now.date())]
        left = lambda h: max(0.0, self.supply.get(h.date(), newest) - sum(b[h] for b in partners.values()))
        rates, rows = self.in_force(self.rate_steps(now)), []
        for name, b in {**partners, "residual": {h: left(h) for h in hours}}.items():
            boost, bonus = total(self.accrued(b[h], rates[h][1]) for h in hours), self.bonuses.get(name, 0.0)
            full = boost * 168 / len(hours)
            rows.append(dict(partner=name, current_week_hours=len(hours), boost_so_far=cents(boost), projected_boost=cents(full),
                             projected_bonus=cents(bonus), projected_total=cents(full + bonus)))
        return rows
