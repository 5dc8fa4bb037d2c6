"""Text operators against slow, plain versions over random rows made up for the tests."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cobble.llm import decontamination, quality_rules, secrets, url_rules
from tests.llm.test_text_operators import ODD, frame, prose


def test_benchmark_passages_equal_all_windows(spark):
    r = random.Random(11)
    items = [(i, prose(i, r.choice([12, 30, 60]))) for i in range(8)] + [(8, "again and again " * 12)]
    rows = list(ODD)
    for i in range(60):
        quote = r.choice(items)[1].split()
        for _ in range(r.choice([0, 0, 1, 2])):
            quote[r.randrange(len(quote))] = "other"
        rows.append((i + 10, " ".join([prose(i + 500, r.randrange(5, 40)), *quote, prose(i + 900, r.randrange(5, 40))])))

    def shingles(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return [tuple(words[i:i + 5]) for i in range(len(words) - 4)]

    expected = {}
    for i, text in rows:
        places = shingles(text)
        for item, quoted in items:
            wanted = shingles(quoted)
            counts = Counter(wanted)
            for at in (k for k, s in enumerate(places) if s in counts):
                window = places[at:at + len(wanted)]
                common = (Counter(window) & counts).total()
                similarity = common / (len(window) + len(wanted) - common)
                if similarity >= 0.8 and (similarity, -at) > expected.get((i, item), (0, 0)):
                    expected[i, item] = similarity, -at
    got = decontamination.find_benchmark_passages(frame(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(expected) > 30
    assert {(x.doc_id, x.item_id): (pytest.approx(x.similarity), -x.at) for x in got} == expected


def test_fingerprints_reach_similar_passages(spark):
    """At the least similarity that counts, the radius holds at least 99 % of passages."""
    # 50 shingles each, 44 of them shared: 44 / 56 is just below 0.8, 45 / 55 just above.
    pairs = spark.range(20_000).select(*(
        F.transform(F.sequence(F.lit(0), F.lit(49)), lambda k, s=side: F.xxhash64("id", k, F.when(k >= 45, s).otherwise(0))).alias(name)
        for side, name in ((1, "a"), (2, "b"))))
    for name in ("a", "b"):
        pairs = pairs.withColumn("shingles", F.col(name)).withColumn(f"print_{name}", F.expr(decontamination.FINGERPRINT))
    near = F.bit_count(F.col("print_a").bitwiseXOR(F.col("print_b"))) <= decontamination.RADIUS
    assert pairs.agg(F.avg(near.cast("int"))).first()[0] >= 0.99


def test_known_secrets_equal_plain_patterns(spark):
    # Invented keys and names in the form of real ones.
    r = random.Random(12)
    parts = ["password", "api_key", "ApiKey", "TOKEN", "secretsecret", "=", ":", " ", '"', "'", "AKIA", "AKIAAKIA", "0123456789ABCDEF", "deadbeef", "0123abcd", "é", "\n", "x-y/z+", "ſecret", "."]
    rows = [(i, "".join(r.choice(parts) for _ in range(r.randrange(30)))) for i in range(10, 1500)] + ODD
    patterns = [
        ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A), 2, 12),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18), ("hex", re.compile("[0-9a-f]+"), 0, 16)]
    got = {x.doc_id: x.spans for x in secrets.find_secrets(frame(spark, rows), {}).collect()}
    found = 0
    for i, text in rows:
        spans = [(m.start(), k, m.end()) for k, (_, p, group, least) in enumerate(patterns) for m in p.finditer(text or "") if len(m[group]) >= least]
        assert [tuple(s) for s in got[i]] == [(patterns[k][0], start, end) for start, k, end in sorted(spans)], text
        found += len(spans)
    assert found > 500


def test_url_verdicts_equal_trying_every_rule(spark):
    r = random.Random(13)
    words = ["ab", "abc", "b", "shop", "x1", "com", "org"]
    name = lambda n, sep: sep.join(r.choice(words) for _ in range(r.randrange(1, n)))
    urls = [f"http://{name(4, r.choice('.-'))}.{r.choice(['com', 'org'])}{r.choice(['', '/', '/' + name(3, '/'), '/' + name(3, '-') + '?q'])}" for _ in range(400)]
    rules = [(f"{name(3, '.')}/{r.choice(['', name(2, '/')])}", r.choice(["allow", "block"]), True) for _ in range(25)]
    rules += [(r.choice(["*^{}^*", "*{}*", "{}*", "*.{}/*", "*-{}^*/b*"]).format(name(3, "-")), r.choice(["allow", "block"]), False) for _ in range(25)]

    def fits(rule, suffix, host, path):
        site, slash, rest = rule.partition("/")
        edge = r"(?:(?<![a-zA-Z0-9])|(?![a-zA-Z0-9]))"
        plain = lambda text, any_: "".join({"*": any_, "^": edge}.get(c, re.escape(c)) for c in text)
        if suffix:
            return (host == site or host.endswith("." + site)) and path.startswith("/" + rest)
        if slash:
            return re.fullmatch(plain(site, "[^/]*") + "/" + plain(rest, ".*"), host + path) is not None
        return re.fullmatch(plain(site.rstrip("*"), "[^/]*") + ".*" * site.endswith("*"), host + path) is not None

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    table = spark.createDataFrame(rules, url_rules.RULE_SCHEMA)
    matched = 0
    for x in url_rules.judge_urls(pages, table).collect():
        fitting = [(s, len(t), v == "block", t, v) for t, v, s in rules if fits(t, s, x.host, x.path)]
        best = max(fitting, default=(False, 0, False, None, "allow"))
        assert (x.matched, x.verdict) == (best[3], best[4]), (x, best)
        matched += bool(fitting)
    assert matched > 100


def test_urls_meet_only_the_rules_their_words_fetch(spark):
    urls = spark.createDataFrame([("my.casino-win.com", "/a"), ("plain.org", "/b/c"), ("a.org", "/casino")], "host string, path string")
    rules = spark.createDataFrame(url_rules.PATTERN_RULES + [("*any*", "block", False)], url_rules.RULE_SCHEMA)
    got = {(x.host, x.rule) for x in url_rules.candidate_rules(urls, rules).collect()}
    assert got == {("my.casino-win.com", "*^casino^*"), ("a.org", "*^casino^*"), *((h, "*any*") for h in ("my.casino-win.com", "plain.org", "a.org"))}


def test_quality_scores_equal_the_rules_read_one_by_one(spark):
    rules = [(0.7, "length > 20.0D"), (-1.5, "new_words <= 0.5D and symbols > 0.01D"), (0.4, "word_length <= 5.5D"), (-0.3, "capitals > 0.1D and digits <= 0.2D and new_lines > 0.4D")]
    model = quality_rules.RuleModel(0.2, rules)
    rows = ODD + [(10, "A# a# a# a# a# a#"), (11, "ONE two\nONE two\n12"), (12, prose(1, 30)), (13, "é" * 30 + "😀 B")]
    for (_, text), x in zip(rows, model.score(frame(spark, rows)).collect()):
        t = text or ""
        share = lambda chars: sum(c in chars for c in t) / max(len(t), 1)
        words, lines = t.split(" "), t.split("\n")
        stats = {"length": len(t), "symbols": share("#*$%&|<>{}\\^~@="), "capitals": share("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), "digits": share("0123456789"),
                 "new_words": len(set(words)) / len(words), "new_lines": len(set(lines)) / len(lines), "word_length": len(t) / len(words)}
        total = 0.2 + sum(w for w, rule in rules if all(eval(c.rstrip("D"), {}, stats) for c in rule.split(" and ")))
        assert x.score == pytest.approx(1 / (1 + 2.718281828459045 ** -total))
