"""Jobs over the whole landed test tables, compared with plain-Python versions.

The ``odd`` tables hold nulls, repeated rows, repeated keys and broken
payloads; ``sf0.001`` is a small clean-ish scale.
"""

from __future__ import annotations

import math
from collections import Counter

import pytest

from postwire.plans import batch

from . import brute
from .conftest import table_rows

SCALES = ["odd", "sf0.001"]


def bag(rows):
    def norm(v):
        if isinstance(v, float) and math.isnan(v):
            return "NaN"
        if isinstance(v, list):
            return tuple(v)
        return v

    return Counter(tuple(norm(v) for v in r) for r in rows)


@pytest.fixture(scope="module", params=SCALES)
def scale(request, data_root):
    d = f"{data_root}/{request.param}"
    return d, {
        "posts": table_rows(d, "post_messages"),
        "profiles": table_rows(d, "profile_messages"),
        "kafka": table_rows(d, "tweet_records"),
    }


def test_keyed_posts(spark, scale):
    d, t = scale
    assert bag(batch.keyed_posts(spark, d).collect()) == bag(brute.keyed_posts(t["posts"]))


def test_keyed_profiles(spark, scale):
    d, t = scale
    assert bag(batch.keyed_profiles(spark, d).collect()) == bag(brute.keyed_profiles(t["profiles"]))


def test_post_texts(spark, scale):
    d, t = scale
    assert bag(batch.post_texts(spark, d).collect()) == bag(brute.post_texts(t["posts"]))


def test_flat_authors(spark, scale):
    d, t = scale
    assert bag(batch.flat_authors(spark, d).collect()) == bag(brute.flat_authors(t["profiles"]))


def test_nested_authors(spark, scale):
    d, t = scale
    assert bag(batch.nested_authors(spark, d).collect()) == bag(brute.nested_authors(t["kafka"]))


def test_quarantines_complement_good_rows(spark, scale):
    d, t = scale
    post_ids = {r["message_id"] for r in t["posts"]}
    profile_ids = {r["message_id"] for r in t["profiles"]}
    kafka_keys = {(r["topic"], r["kafka_partition"], r["record_offset"]) for r in t["kafka"]}

    good_posts = [r.message_id for r in batch.keyed_posts(spark, d).collect()]
    bad_posts = [r.message_id for r in batch.bad_post_messages(spark, d).collect()]
    assert len(good_posts) + len(bad_posts) == len(post_ids)
    assert set(good_posts) | set(bad_posts) == post_ids

    good_profiles = [r.message_id for r in batch.keyed_profiles(spark, d).collect()]
    bad_profiles = [r.message_id for r in batch.bad_profile_messages(spark, d).collect()]
    assert len(good_profiles) + len(bad_profiles) == len(profile_ids)
    assert set(good_profiles) | set(bad_profiles) == profile_ids

    bad_records = batch.bad_tweet_records(spark, d).collect()
    assert batch.nested_authors(spark, d).count() + len(bad_records) == len(kafka_keys)


def test_follower_filters(spark, scale):
    d, t = scale
    above = [r for r in brute.nested_authors(t["kafka"]) if (lambda c: not math.isnan(c) and c > 200)(brute.as_double(r[3]))]
    assert bag(batch.authors_above_threshold(spark, d).collect()) == bag(above)
    at_least = [r for r in brute.flat_authors(t["profiles"]) if (lambda c: not math.isnan(c) and c >= 200)(brute.as_double(r[3]))]
    assert bag(batch.profiles_at_least_threshold(spark, d).collect()) == bag(at_least)


def test_windowed_word_counts(spark, scale):
    d, t = scale
    assert bag(batch.windowed_word_counts(spark, d, seconds=60).collect()) == bag(
        brute.windowed_word_counts(t["posts"], 60)
    )


def test_word_tokens_and_split(spark, scale):
    d, t = scale
    texts = brute.post_texts(t["posts"])
    tokens = [(m, ts, i, w) for m, ts, x in texts for i, w in enumerate(brute.words(x))]
    assert bag(batch.word_tokens(spark, d).collect()) == bag(tokens)
    pieces = [(m, i, w) for m, _ts, x in texts for i, w in enumerate(brute.java_split(x))]
    assert bag(batch.split_words(spark, d).collect()) == bag(pieces)


@pytest.mark.parametrize("seconds", [60, 86400])
def test_source_digest_backfill(spark, scale, seconds, tmp_path):
    d, t = scale
    got = batch.source_digest_backfill(spark, d, "android", seconds, output=str(tmp_path / "out")).collect()
    assert bag(got) == bag(brute.source_digests(t["profiles"], t["posts"], "android", seconds))


def test_source_digest_unwindowed(spark, scale):
    d, t = scale
    got = [(None, r.user_id, r.username, r.tweets) for r in batch.source_digest_unwindowed(spark, d).collect()]
    assert bag(got) == bag(brute.source_digests(t["profiles"], t["posts"], "android", None))


def test_posts_from_source(spark, scale):
    d, t = scale
    expected = [r for r in brute.keyed_posts(t["posts"]) if brute.contains_ignore_case(r[4], "android")]
    assert bag(batch.posts_from_source(spark, d).collect()) == bag(expected)


def test_user_window_cogroup_sums(spark, scale):
    d, t = scale
    rows = batch.user_window_cogroup(spark, d).collect()
    assert sum(r.profiles for r in rows) == len(brute.keyed_profiles(t["profiles"]))
    assert sum(r.posts for r in rows) == len(brute.keyed_posts(t["posts"]))
    assert all(r.profiles + r.posts > 0 for r in rows)


def test_orphans_never_share_a_key_with_digests(spark, scale, tmp_path):
    d, _t = scale
    orphans = {(r.window_start, r.user_id) for r in batch.orphan_source_posts(spark, d).collect()}
    digests = {(r.window_start, r.user_id) for r in batch.source_digest_backfill(spark, d, output=str(tmp_path / "o")).collect()}
    assert orphans and digests and not orphans & digests


def test_top_words_rank_consecutively(spark, scale):
    d, t = scale
    counts = brute.windowed_word_counts(t["posts"], 3600)
    by_window = {}
    for w, word, n in counts:
        by_window.setdefault(w, []).append((-n, word))
    expected = [(w, i + 1, word, -negn) for w, lst in by_window.items() for i, (negn, word) in enumerate(sorted(lst)[:10])]
    assert bag(batch.top_words_per_window(spark, d).collect()) == bag(expected)


def test_approximate_summaries_within_bounds(spark, scale):
    d, t = scale
    posts = brute.keyed_posts(t["posts"])
    authors = {}
    for _m, ts, uid, *_ in posts:
        authors.setdefault(brute.window_start(ts, 3600), set()).add(uid)
    for r in batch.approx_distinct_authors(spark, d).collect():
        exact = len(authors[r.window_start])
        assert abs(r.authors - exact) <= (0 if exact < 100 else 0.05 * exact)

    profiles = [p for p in brute.keyed_profiles(t["profiles"]) if p[6] is not None]
    counts = {}
    for p in profiles:
        counts.setdefault(brute.window_start(p[1], 3600), []).append(p[6])
    for r in batch.approx_follower_quantiles(spark, d).collect():
        vals = sorted(counts[r.window_start])
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.99, r.p99)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * len(vals) <= q * len(vals) <= hi + 0.01 * len(vals)


# --------------------------------------------------------- further reports


def _kafka_authors_with_keys(kafka_rows):
    out = {}
    for r in kafka_rows:
        obj = brute.json_object(r["value"])
        user = obj.get("user") if obj else None
        u = user.value if user is not None and isinstance(user.value, dict) else None
        vals = [brute.text(u, k) for k in ("id", "screen_name", "followers_count")]
        if u is None or any(v is None for v in vals) or brute.as_double(vals[2]) is None:
            continue
        out[(r["topic"], r["kafka_partition"], r["record_offset"])] = (brute.naive(r["ts"]), *vals)
    return out


def _above(c, n=200):
    d = brute.as_double(c)
    return not math.isnan(d) and d > n


def test_author_windows_and_first_crossing(spark, scale):
    d, t = scale
    authors = {k: v for k, v in _kafka_authors_with_keys(t["kafka"]).items() if _above(v[3])}
    groups = {}
    for (topic, part, off), (ts, uid, name, count) in authors.items():
        key = (brute.window_start(ts, 5), uid)
        n, best = groups.get(key, (0, None))
        cand = (ts, part, off, name, count)
        groups[key] = (n + 1, cand if best is None or cand[:3] > best[:3] else best)
    expected = [(w, u, n, b[3], b[4]) for (w, u), (n, b) in groups.items()]
    assert bag(batch.popular_author_windows(spark, d).collect()) == bag(expected)

    first = {}
    for ts, uid, name, count in authors.values():
        cand = (ts, brute.as_double(count), name, count)
        if uid not in first or cand < first[uid]:
            first[uid] = cand
    assert bag(batch.first_popular_crossing(spark, d).collect()) == bag(
        [(u, c[0], c[2], c[3]) for u, c in first.items()]
    )


def test_cross_topic_follower_gap(spark, scale):
    d, t = scale
    kafka_max = {}
    for _ts, uid, _name, count in brute.nested_authors(t["kafka"]):
        v = brute.as_double(count)
        if not math.isnan(v) and not math.isinf(v) and v == math.floor(v):
            kafka_max[uid] = max(kafka_max.get(uid, -(2**63)), int(v))
    profile_max = {}
    for p in brute.keyed_profiles(t["profiles"]):
        if p[6] is not None:
            profile_max[p[2]] = max(profile_max.get(p[2], -(2**63)), p[6])
    expected = [(u, k, profile_max[u], k - profile_max[u]) for u, k in kafka_max.items() if u in profile_max]
    assert bag(batch.cross_topic_follower_gap(spark, d).collect()) == bag(expected)


def test_user_and_source_word_counts(spark, scale):
    d, t = scale
    posts = brute.keyed_posts(t["posts"])
    per_user = Counter()
    per_source = Counter()
    for _m, ts, uid, _id, src, text in posts:
        for w in brute.words(text):
            per_user[(uid, w)] += 1
            if brute.contains_ignore_case(src, "android"):
                per_source[(brute.window_start(ts, 60), w)] += 1
    assert bag(batch.user_word_counts(spark, d).collect()) == bag([(u, w, n) for (u, w), n in per_user.items()])
    assert bag(batch.source_word_counts(spark, d).collect()) == bag([(s, w, n) for (s, w), n in per_source.items()])


def test_first_profiles_and_sorted_texts(spark, scale):
    d, t = scale
    first = {}
    for _m, ts, uid, _name, screen, _f, _g in brute.keyed_profiles(t["profiles"]):
        key = (brute.window_start(ts, 60), uid)
        cand = (ts, screen is None, screen or "", screen)
        if key not in first or cand[:3] < first[key][:3]:
            first[key] = cand
    assert bag(batch.first_profiles(spark, d).collect()) == bag([(w, u, c[0], c[3]) for (w, u), c in first.items()])

    texts = {}
    for _m, ts, uid, _id, src, text in brute.keyed_posts(t["posts"]):
        if text is not None and brute.contains_ignore_case(src, "android"):
            texts.setdefault((brute.window_start(ts, 60), uid), []).append(text)
    expected = [(w, u, tuple(sorted(x, key=brute.utf16_key)), len(x)) for (w, u), x in texts.items()]
    assert bag(batch.source_texts_sorted(spark, d).collect()) == bag(expected)


def test_profile_reports(spark, scale):
    d, t = scale
    profiles = brute.keyed_profiles(t["profiles"])
    ends = {}
    for m, ts, uid, _n, _s, _f, followers in profiles:
        if followers is None:
            continue
        lo, hi = ends.get(uid, ((ts, m, followers), (ts, m, followers)))
        ends[uid] = (min(lo, (ts, m, followers)), max(hi, (ts, m, followers)))
    expected = [(u, lo[0], lo[2], hi[0], hi[2], hi[2] - lo[2]) for u, (lo, hi) in ends.items()]
    assert bag(batch.follower_change(spark, d).collect()) == bag(expected)

    seen = {}
    for _m, ts, uid, _n, screen, _f, _g in profiles:
        if screen is not None:
            cur = seen.setdefault(uid, {})
            cur[screen] = min(cur.get(screen, ts), ts)
    renamed = []
    for uid, names in seen.items():
        if len(names) >= 2:
            order = sorted((first_ts, n) for n, first_ts in names.items())
            renamed.append((uid, tuple(n for _ts, n in order), order[1][0]))
    assert bag(batch.renamed_profiles(spark, d).collect()) == bag(renamed)

    best = {}
    for _m, ts, uid, _n, _s, _f, followers in profiles:
        if followers is not None:
            key = (brute.window_start(ts, 60), uid)
            best[key] = max(best.get(key, followers), followers)
    popular = [
        (m, brute.window_start(ts, 60), uid, text, best[(brute.window_start(ts, 60), uid)])
        for m, ts, uid, _id, _src, text in brute.keyed_posts(t["posts"])
        if best.get((brute.window_start(ts, 60), uid), -1) >= 200
    ]
    assert bag(batch.posts_by_popular_profiles(spark, d).collect()) == bag(popular)


def test_source_statistics(spark, scale):
    d, t = scale
    posts = brute.keyed_posts(t["posts"])
    per_source = {}
    per_window = {}
    for _m, ts, uid, _id, src, _text in posts:
        w = brute.window_start(ts, 60)
        n, users = per_source.get((w, src), (0, set()))
        per_source[(w, src)] = (n + 1, users | {uid})
        a, b = per_window.get(w, (0, 0))
        per_window[w] = (a + 1, b + int(brute.contains_ignore_case(src, "android")))
    assert bag(batch.source_post_counts(spark, d).collect()) == bag(
        [(w, s, n, len(u)) for (w, s), (n, u) in per_source.items()]
    )
    assert bag(batch.source_share_per_window(spark, d).collect()) == bag(
        [(w, a, b, b / a) for w, (a, b) in per_window.items()]
    )


def test_heavy_words_meet_their_guarantee(spark, scale):
    d, t = scale
    counts = brute.windowed_word_counts(t["posts"], 3600)
    totals = Counter()
    for w, _word, n in counts:
        totals[w] += n
    got = {(r.window_start, r.word): r.n for r in batch.approx_heavy_words(spark, d).collect()}
    exact = {(w, word): n for w, word, n in counts}
    for (w, word), n in exact.items():
        if n >= 0.005 * totals[w]:
            assert got.get((w, word)) is not None
    for key, n in got.items():
        assert exact[key] >= (0.005 - 0.001) * totals[key[0]]
        assert exact[key] - 0.001 * totals[key[0]] <= n <= exact[key]


def _random_payloads(seed, n):
    """Made-up post and profile payloads in many JSON spellings, some broken."""
    import json
    import random

    rng = random.Random(seed)
    texts = ["plain", "día más", "😀 emoji", 'say "hi"', "tab\tnew\nline", "back\\slash", "", "Ａ full-width", "ΣΟΣ"]
    numbers = ["200", "201.0", "2e2", "-5", "3000000000", "0", "12345678901234567890"]
    strings = ["201", " 12 ", "abc", "", "NaN", "1,024", "201e0", "inf", "Infinity"]

    def value():
        kind = rng.random()
        if kind < 0.45:
            return json.dumps(rng.choice(texts), ensure_ascii=rng.random() < 0.3)
        if kind < 0.65:
            return json.dumps(rng.choice(strings))
        if kind < 0.85:
            return rng.choice(numbers)
        return rng.choice(["null", "true", "[1,2]", '{"a":1}'])

    keys = ["id", "source", "text", "user.id", "user.name", "user.screen_name", "user.friends_count", "user.followers_count", "extra"]
    out = []
    for _ in range(n):
        chosen = rng.sample(keys, rng.randint(0, len(keys)))
        body = ", ".join(f'"{k}": {value()}' for k in chosen)
        payload = "{" + body + "}"
        roll = rng.random()
        if roll < 0.08:
            payload = payload[: rng.randint(0, max(0, len(payload) - 1))]
        elif roll < 0.12:
            payload = payload + " trailing"
        elif roll < 0.16:
            payload = rng.choice(["[]", "null", "", "not json", '"str"', "5"])
        elif roll < 0.22 and "'" not in payload and '\\"' not in payload:
            payload = payload.replace('"', "'")
        out.append(payload)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_payloads_parse_like_the_plain_reader(spark, seed):
    from datetime import datetime

    from postwire.operators import records

    payloads = _random_payloads(seed, 400)
    t0 = datetime(2026, 3, 2)
    rows = [{"message_id": f"m{i:04d}", "publish_time": t0, "received_at": t0, "data": p} for i, p in enumerate(payloads)]
    df = spark.createDataFrame(
        [(r["message_id"], r["publish_time"], r["received_at"], r["data"]) for r in rows],
        "message_id STRING, ts TIMESTAMP, received_at TIMESTAMP, data STRING",
    )
    assert bag(records.keyed_posts(df).collect()) == bag(brute.keyed_posts(rows))
    assert bag(records.keyed_profiles(df).collect()) == bag(brute.keyed_profiles(rows))
    assert bag(records.post_texts(df).collect()) == bag(brute.post_texts(rows))
    assert bag(records.flat_authors(df).collect()) == bag(brute.flat_authors(rows))


def _random_kafka_values(seed, n):
    """Made-up nested posts, notices and broken values."""
    import json
    import random

    rng = random.Random(seed)
    ids = ["1000000000000000001", "42", "007"]
    counts = ["75", "201", "200.5", "2e2", "NaN", "-Infinity", "inf", "abc", "null"]

    def user():
        fields = {}
        if rng.random() < 0.9:
            uid = rng.choice(ids)
            fields["id"] = uid if rng.random() < 0.5 else json.dumps(uid)
        if rng.random() < 0.9:
            fields["screen_name"] = json.dumps(rng.choice(["outer", "ínner", "a b", ""]), ensure_ascii=rng.random() < 0.5)
        if rng.random() < 0.9:
            c = rng.choice(counts)
            fields["followers_count"] = c if c in ("75", "201", "null") or rng.random() < 0.3 else json.dumps(c)
        return "{" + ",".join(f'"{k}":{v}' for k, v in fields.items()) + "}"

    out = []
    for _ in range(n):
        roll = rng.random()
        if roll < 0.1:
            out.append(rng.choice([None, '{"delete":{"status":{"id":1}}}', '{"limit":{"track":3}}', "[]", "broken {"]))
            continue
        parts = [f'"text":{json.dumps("t")}', f'"user":{user()}']
        if rng.random() < 0.3:
            parts.append(f'"quoted_status":{{"user":{user()}}}')
        rng.shuffle(parts)
        out.append("{" + ",".join(parts) + "}")
    return out


@pytest.mark.parametrize("seed", [4, 5])
def test_random_kafka_values_parse_like_the_plain_reader(spark, seed):
    from datetime import datetime

    from postwire.operators import records

    t0 = datetime(2026, 3, 2)
    rows = [
        {"topic": "t", "kafka_partition": i % 3, "record_offset": i, "key": None, "value": v, "ts": t0, "timestamp_type": 0}
        for i, v in enumerate(_random_kafka_values(seed, 400))
    ]
    df = spark.createDataFrame(
        [tuple(r.values()) for r in rows],
        "topic STRING, kafka_partition INT, record_offset BIGINT, key STRING, value STRING, ts TIMESTAMP, timestamp_type INT",
    )
    assert bag(records.nested_authors(df).collect()) == bag(brute.nested_authors(rows))
    assert records.bad_kafka_records(df).count() == len(rows) - len(brute.nested_authors(rows))
