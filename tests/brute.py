"""Request-at-a-time reference implementations of the merges, in plain Python.

They process a batch one request at a time in seq order, the way an online service
would, and serve as the brute-force side of the merge tests.
"""

from __future__ import annotations

import decimal
import unicodedata

LIMITS = {"username": 100, "email": 255, "first_name": 100, "last_name": 100,
          "city": 100, "state": 2, "country": 100}
REQUIRED = ["username", "email", "first_name", "last_name", "city", "state"]


def _once(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r["seq"], r)
    return [seen[k] for k in sorted(seen)]


def _age(text):
    if text is None or text == "" or not all(unicodedata.category(c) == "Nd" for c in text):
        return 0
    value = int("".join(str(unicodedata.decimal(c)) for c in text))
    return value if value < 2**31 else 0


def insert_users(users, batch):
    names = {u["username"] for u in users}
    emails = {u["email"] for u in users}
    seen_names, seen_emails = set(), set()
    next_id = max([u["user_id"] for u in users] or [0])
    out = {}
    for r in _once(batch):
        if any(r[c] is None for c in REQUIRED):
            out[r["seq"]] = ("missing_field", None)
            continue
        if any(r[c] is not None and len(r[c]) > n for c, n in LIMITS.items()):
            out[r["seq"]] = ("too_long", None)
            continue
        taken = (r["username"] in names or r["email"] in emails
                 or r["username"] in seen_names or r["email"] in seen_emails)
        seen_names.add(r["username"])
        seen_emails.add(r["email"])
        if taken:
            out[r["seq"]] = ("taken", None)
            continue
        next_id += 1
        country = r["country"] if r["country"] not in (None, "") else "Brazil"
        out[r["seq"]] = (None, (next_id, country, _age(r["age"])))
    return out


def mark_watched(watched, batch, user_ids, movie_ids):
    pairs = {(w["user_id"], w["movie_id"]) for w in watched}
    next_id = max([w["watched_id"] for w in watched] or [0])
    new, reasons = {}, {}
    for r in _once(batch):
        if r["user_id"] is None or r["movie_id"] is None:
            reasons[r["seq"]] = "missing_field"
        elif r["user_id"] not in user_ids:
            reasons[r["seq"]] = "unknown_user"
        elif r["movie_id"] not in movie_ids:
            reasons[r["seq"]] = "unknown_movie"
        else:
            reasons[r["seq"]] = None
            key = (r["user_id"], r["movie_id"])
            if key not in pairs:
                pairs.add(key)
                next_id += 1
                new[key] = (next_id, r["watched_at"])
    return new, reasons


def store(x):
    return decimal.Decimal(repr(x)).quantize(decimal.Decimal("0.1"), rounding=decimal.ROUND_HALF_UP)


def upsert_ratings(ratings, batch, user_ids, movie_ids):
    table = {(r["user_id"], r["movie_id"]): [r["rating_id"], r["rating"], r["liked"], r["rated_at"]]
             for r in ratings}
    next_id = max([r["rating_id"] for r in ratings] or [0])
    reasons = {}
    for r in _once(batch):
        if r["user_id"] is None or r["movie_id"] is None or r["rating"] is None:
            reasons[r["seq"]] = "missing_field"
        elif r["rating"] < 1 or r["rating"] > 5:
            reasons[r["seq"]] = "out_of_range"
        elif r["user_id"] not in user_ids:
            reasons[r["seq"]] = "unknown_user"
        elif r["movie_id"] not in movie_ids:
            reasons[r["seq"]] = "unknown_movie"
        else:
            reasons[r["seq"]] = None
            liked = r["liked"] if r["liked"] is not None else r["rating"] >= 4
            key = (r["user_id"], r["movie_id"])
            if key in table:
                table[key][1:] = [store(r["rating"]), liked, r["rated_at"]]
            else:
                next_id += 1
                table[key] = [next_id, store(r["rating"]), liked, r["rated_at"]]
    return table, reasons
