"""Text operators against plain versions, on rows made up for the tests: odd, empty, repeated and long ones."""

import math
import os
import random
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cobble.llm import decontamination, jaccard_join, language_model, line_rules, pseudonyms, quality_rules
from cobble.llm import secrets, sentencepieces, token_counts, url_rules
from cobble.llm.components import component_of
from tests.conftest import shuffle_files

WORDS = [a + b for a in "ka lo mi nu pe ra si to".split() for b in "ber den fol gim han jor".split()]
ODD = [(1, None), (None, "A b"), (2, ""), (2, "  \n\t"), (3, "x" * 50_000), (3, "x" * 50_000)]


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(n))


def frame(spark, rows):
    """Documents with columns whose names the operators use themselves."""
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.withColumns({"source": F.lit(None).cast("string"), "key": F.lit(1), "score": F.lit("s"), "id": F.lit(2), "found": F.lit(3)})


def test_pieces_equal_the_library(spark):
    encoder = sentencepieces.ChunkEncoder(sentencepieces.file_bytes(sentencepieces.default_model()), table_size=50)
    r = random.Random(1)
    parts = [*"ab \n▁é안😀\t　ﬁ<>0\r\x00", "  ", "the ", " the", "\n\n"]
    texts = ["".join(r.choice(parts) for _ in range(r.randrange(14))) for _ in range(3000)]
    for text, ids in zip(texts, encoder.encode(texts)):
        expected = encoder.model.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert encoder.decode(ids) == encoder.model.decode(expected)
    rows = sentencepieces.encode_texts(frame(spark, ODD), sentencepieces.default_model()).collect()
    assert len(rows) == len(ODD) and len(rows[0].ids) == 8


def test_token_counts_equal_greedy_matching(spark):
    pieces = ["_", "_a", "_ab", "_abc", "a", "b", "ab", "bcd", "cde", "d", "e", "_bcdef"]

    def greedy(word):
        rest, n = "_" + word, 0
        while rest:
            size = max((len(p) for p in pieces if rest.startswith(p)), default=0)
            if not size:
                return None
            rest, n = rest[size:], n + 1
        return n

    counter, r = token_counts.PieceCounter(pieces, "_"), random.Random(2)
    for _ in range(5000):
        word = "".join(r.choice("abcdef") for _ in range(r.randrange(1, 9)))
        assert counter.count(word) == greedy(word), word
    assert token_counts.count_tokens(frame(spark, ODD), ["▁", "x", "b"]).count() == len(ODD)


def test_near_duplicates_equal_brute_force(spark):
    r, rows = random.Random(3), list(ODD)
    for base in range(12):
        words = prose(base, r.choice([2, 12, 25, 60, 300])).split()
        for _ in range(6):
            copy = list(words)
            for _ in range(r.randrange(4)):
                copy[r.randrange(len(copy))] = r.choice(WORDS)
            rows.append((len(rows) + 10, " ".join(copy)))
    for percent, n in ((90, 3), (80, 5)):
        sets = {i: set(jaccard_join.ngram_set(t, n).tolist()) for i, t in rows if i is not None}
        group = {i: i for i in sets}
        for a in sorted(sets):
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    low, high = sorted((group[a], group[b]))
                    group = {k: low if v == high else v for k, v in group.items()}
        got = jaccard_join.near_duplicates(frame(spark, rows), percent=percent, n=n).collect()
        assert len(got) == len(rows)
        assert {x.doc_id: x.component_id for x in got if x.doc_id and x.doc_id > 3} == {k: v for k, v in group.items() if k > 3}
    assert jaccard_join.near_duplicates(frame(spark, ODD).limit(0)).count() == 0


def test_a_common_phrase_does_not_gather_short_texts(spark, monkeypatch):
    # Made-up texts of 60 words: 20 in all of them, 40 of their own; the last differs from the first in one word.
    texts = [" ".join([f"all{w}" for w in range(20)] + [f"own{i}x{w}" for w in range(40)]) for i in range(300)]
    texts.append(texts[0] + " more")
    gathered, component_of = [], jaccard_join.component_of
    monkeypatch.setattr(jaccard_join, "component_of", lambda links: gathered.append(component_of(links)) or gathered[-1])
    found = jaccard_join.near_duplicates(frame(spark, list(enumerate(texts))), percent=80, n=5)
    assert {r.doc_id: r.component_id for r in found.collect() if r.doc_id != r.component_id} == {300: 0}
    assert gathered[0].count() == 2


def test_components_of_a_long_chain(spark):
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in component_of(links).collect()} == {0}


def test_benchmark_passages(spark):
    items = [(1, prose(100, 40)), (2, prose(101, 70)), (3, "two words"), (4, ""), (None, None)]
    edited = items[1][1].split()
    edited[35] = "changed"
    rows = ODD + [(10, prose(1, 200) + ". " + items[0][1].upper() + " " + prose(2, 90)), (11, prose(3, 30) + " " + " ".join(edited)), (12, prose(4, 400)), (13, "only two words")]
    got = decontamination.find_benchmark_passages(frame(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.at) for r in got} == {(10, 1, 200), (11, 2, 30), (13, 3, 1)}
    assert {r.doc_id: round(r.similarity, 3) for r in got}[11] == round(61 / 71, 3)


def test_line_rules(spark):
    menu = "Home About us Contact and other pages of this site\n"
    rows = [(i, menu + prose(i, 60)) for i in range(30)] + [(50, menu + "Hello"), (51, prose(51, 8))] + ODD
    docs = frame(spark, rows).withColumn("source", F.lit("host"))
    got = {r.doc_id: r for r in line_rules.judge_documents(docs).collect()}
    assert all(got[i].kept for i in range(10, 30)) and not got[50].kept and not got[50].base_failed and got[51].base_failed
    words = "a b c d e f a b c d e g".split()
    assert line_rules.repeated_words(words) == 10
    assert line_rules.text_counts("a #\n\na #\n \n") == (4, 4, 2, 1, 0)


def test_recurring_lines_do_not_depend_on_the_size_of_the_host(spark):
    footer = "All rights reserved by the owners of this site and their partners\n"
    rows = [(i, footer + "Hello " + WORDS[i]) for i in range(11)] + [(i, prose(i, 12)) for i in range(100, 1100)]
    for size in (20, len(rows)):
        docs = frame(spark, rows[:size]).withColumn("source", F.lit("host"))
        got = {r.doc_id: r for r in line_rules.judge_documents(docs).collect()}
        assert not any(got[i].kept for i in range(11)) and all(got[i].kept for i in range(100, 109))


def test_recurring_lines_are_removed_wherever_they_stand(spark):
    page = "\n\n".join(f"{n} comments" for n in range(100))
    rows = [(i, f"{page}\n{WORDS[i]}") for i in range(4, 15)] + [(i, f"12 Comments\n\n{prose(i, 20)}\n7 comments\n\nEnd {WORDS[i]}\n") for i in range(20, 30)] + ODD
    got = {r.doc_id: r for r in line_rules.judge_documents(frame(spark, rows)).collect()}
    assert all((got[i].text, got[i].chars_left, got[i].kept) == (WORDS[i], len(WORDS[i]), False) for i in range(4, 15))
    assert all(got[i].text == f"{prose(i, 20)}\nEnd {WORDS[i]}\n" and got[i].kept for i in range(20, 30))
    assert got[1].text is None and got[3].text == "x" * 50_000


def test_only_texts_with_recurring_lines_are_shuffled(spark):
    # Made-up texts of random letters, which hardly compress; a few share a line.
    r = random.Random(5)
    rows = [(i, "".join(r.choices(string.ascii_letters, k=20_000)) + ("\nAll rights reserved" if i < 12 else "")) for i in range(300)]
    before = shuffle_files(spark)
    got = {r.doc_id: r.chars_left for r in line_rules.judge_documents(frame(spark, rows)).collect()}
    moved = sum(size for f, size in shuffle_files(spark).items() if f not in before)
    assert got == {i: 20_000 for i in range(300)}
    assert 0 < moved < 300 * 20_000 / 4


def test_pseudonyms(spark):
    people = "Mrs. Anna Berg met Mr. Berg"
    data = ["ana.21@mail.example.org", "+1 (988) 555-2485", "42.144.35.254", "4041894974608795"]
    rows = [(10, f"Write to {data[0]} or {data[1]}. {people}."), (11, " ".join(data) + " end 1.2.3 v4.0"), (12, prose(5, 50))] + ODD
    got = {r.doc_id: r for r in pseudonyms.pseudonymize(frame(spark, rows), "key").collect()}
    text = got[10].text + got[11].text
    assert not any(d in text for d in data) and "Anna" not in text and "Berg" not in text
    assert got[12].text == rows[2][1] and got[11].text.endswith(" end 1.2.3 v4.0") and got[1].text is None
    email = got[11].text.split()[0]
    assert f"Write to {email} or +1 (" in got[10].text
    family = got[10].text.split(" met ")[0].split()[-1]
    assert got[10].text.endswith(f" met Mr. {family}.")


def test_phone_formats_and_names_without_title(spark):
    # Invented numbers and people.
    phones = ["555-123-4567", "0171 1234567", "+33 1 23 45 67 89", "01 23 45 67 89", "(030) 123 4567", "020 7946 0958", "+44 (0)20 7946 0958", "030/1234567", "01711234567"]
    plain = "On 01.02.2023 14:30 and 2023-01-02 we sold 1,234,567 of 100 200 300 at 0.1234567890, v1.2.3"
    rows = [(i, f"Call {p}, now") for i, p in enumerate(phones, 10)] + [(30, plain), (31, "Berg said that Anna slept")]
    people = "Mrs Anna Berg came. Berg said: Anna's hat is Berg's. Bergen is far. Mr O'Neil-Berg met O'Neil-Berg"
    got = {r.doc_id: r for r in pseudonyms.pseudonymize(frame(spark, rows + [(32, people)]), "key").collect()}
    for i, p in enumerate(phones, 10):
        new = got[i].text[5:-5]
        assert got[i].n_replaced == 1 and new != p and [c.isdigit() for c in new] == [c.isdigit() for c in p], (p, new)
    assert [got[i].text for i in (30, 31)] == [t for _, t in rows[-2:]]
    anna, berg = got[32].text.split()[1:3]
    other = got[32].text.split()[-1]
    assert got[32].text == f"Mrs {anna} {berg} came. {berg} said: {anna}'s hat is {berg}'s. Bergen is far. Mr {other} met {other}"
    assert len({anna, berg, other, "Anna", "Berg", "O'Neil-Berg"}) == 6


def test_colliding_surrogates_are_drawn_again(spark):
    units = spark.range(3000).select(F.concat(F.lit("female:N"), F.col("id")).alias("unit"))
    names = pseudonyms.assign_surrogates(units, "key")
    assert names.count() == names.select("surrogate").distinct().count() == 3000


def test_secrets(spark):
    # Invented keys in the form of real ones.
    r = random.Random(4)
    key = lambda n: "".join(r.choice("0123456789abcdef") for _ in range(n))
    rows = [(i, f"{prose(i, 20)} internationalization_of_names password={key(18)} é AKIA{'7Q' * 8} {prose(i, 5)}") for i in range(40)]
    odd = r.choice("XZ") + "".join(r.choice("0123456789abcdef") for _ in range(27))
    docs = frame(spark, rows + [(90, f"see {odd} now"), (91, "token: short1 deadbeefdeadbee"), *ODD])
    ratio = secrets.train(docs)
    got = {x.doc_id: [tuple(s) for s in x.spans] for x in secrets.find_secrets(docs, ratio).collect()}
    assert [s[0] for s in got[0]] == ["assign", "hex", "access"] and got[91] == [] and got[3] is not None
    assert got[90] and got[90][0][1:] in {(4, 32), (5, 32)}
    masked = {x.doc_id: x for x in secrets.mask_secrets(docs, ratio).collect()}
    assert "password" not in masked[0].text and masked[0].text.count("[secret]") == 2 and masked[0].text.startswith(prose(0, 20))
    assert masked[91].text.startswith("token: short1") and masked[1].text is None


def test_secrets_of_letters_only_and_without_known_ones(spark):
    # Invented keys in the form of real ones.
    r = random.Random(5)
    keys = ["".join(r.choice(string.ascii_letters) for _ in range(n)) for n in (12, 16, 24, 40)]
    letters = string.ascii_uppercase
    words = lambda i: " ".join(letters[(i + n) % 26] + "".join(x) for n, x in enumerate(zip(*(prose(s + i, 30).split() for s in (0, 1000, 2000)))))
    plain = [(i, words(i)) for i in range(10, 200)]
    known = [(i, f"{words(i)} {''.join(r.choice('0123456789abcdef') for _ in range(40))}") for i in range(200, 240)]
    for rows in (plain, plain + known):
        docs = frame(spark, [(i, f"see {k} now") for i, k in enumerate(keys)] + rows)
        got = {x.doc_id: [tuple(s) for s in x.spans] for x in secrets.find_secrets(docs, secrets.train(docs)).collect()}
        assert [got[i] for i in range(4)] == [[("random", 4, 4 + len(k))] for k in keys]
        assert not any(s[0] == "random" for i in range(10, 10 + len(rows)) for s in got[i])


def test_url_rules(spark):
    urls = ["https://A.net/x", "http://b.example.net/en/1?q", "http://net", None, "no url", "http://x.example.com/de/a#b", "ftp://q.org/fr/", "http://q.org/free",
            "http://m.casino-win.example.com/en/1", "http://casinos.example.org/", "http://notnet/x"]
    pages = spark.createDataFrame(list(enumerate(urls)) + [(0, urls[0])], "page_id long, url string")
    rules = spark.createDataFrame(url_rules.SITE_RULES + url_rules.PATTERN_RULES, url_rules.RULE_SCHEMA)
    got = url_rules.judge_urls(pages, rules).collect()
    assert len(got) == 12
    assert {r.page_id: (r.rule, r.verdict) for r in got} == {
        0: ("net/", "block"), 1: ("example.net/en/", "allow"), 2: (None, "allow"), 3: (None, "allow"), 4: (None, "allow"), 5: ("example.com/de/", "block"),
        6: ("org/fr/", "allow"), 7: (None, "allow"), 8: (None, "block"), 9: (None, "allow"), 10: (None, "allow")}


def test_host_patterns_stay_within_the_host(spark):
    urls = ["http://foo.com/go/www.shop.net/x", "http://news.example.com/film/casino-royale/review", "http://www.shop.net/x", "http://my.casino-royale.com/a/b",
            "http://a.org/zebra", "http://zebra.org/a/b", "http://zebra.org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(url_rules.SITE_RULES + url_rules.PATTERN_RULES + [("*zebra*", "block", False)], url_rules.RULE_SCHEMA)
    got = {r.page_id: r.matched for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == {0: None, 1: None, 2: "net/", 3: "*^casino^*", 4: None, 5: "*zebra*", 6: "*zebra*"}


def test_quality_rules(spark):
    rows = [(i, prose(i, 80) if i % 4 else " ".join(w + "###" for w in prose(i, 80).split())) for i in range(400)]
    docs = frame(spark, rows + [(1000, None), (1001, "")])
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = quality_rules.fit(docs, labels)
    got = {r.doc_id: r.score for r in model.score(docs).collect()}
    assert len(got) == 402 and all((got[i] >= 0.3) == (i % 4 > 0) for i in range(300, 400)) and 0 <= got[1000] == got[1001] <= 1
    assert quality_rules.fit(docs, labels.limit(0)).score(docs).first().score == 0.5


def test_language_model(spark):
    rows = [(i, prose(i % 20, 30)) for i in range(60)] + ODD
    docs = frame(spark, rows)
    counts = Counter(w for _, t in rows for w in [*(t or "").lower().encode().split(), None])
    total = sum(counts.values())
    got = language_model.score_texts(docs, language_model.train(docs)).collect()
    assert len(got) == len(rows)
    for (i, text), r in zip(rows, got):
        words = [*(text or "").lower().encode().split(), None]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), len(words), total) and r.base_score == pytest.approx(base)
    assert sum(r.score for r in got) > sum(r.base_score for r in got)


def test_language_model_counts_all_pairs_and_triples(spark):
    rows = [(i, prose(i % 20, 30)) for i in range(25)] + [(30, "once only here"), (31, "")]
    counts = [Counter(), Counter(), Counter(), Counter()]
    for _, text in rows:
        words = [None, *text.split(), None]
        for n in (1, 2, 3):
            counts[n].update(tuple(words[i:i + n]) for i in range(n == 1, len(words) - n + 1))
    size = sum(counts[1].values()) + len(counts[1]) + 1

    def probability(words):
        if len(words) == 1:
            return (counts[1][words] + 1) / size
        after = [n for k, n in counts[len(words)].items() if k[:-1] == words[:-1]]
        lower = probability(words[1:])
        return (max(counts[len(words)][words] - 0.75, 0) + 0.75 * len(after) * lower) / sum(after) if after else lower

    asked = rows + [(40, "once only kaber unknown here once")]
    model = language_model.train(frame(spark, rows).repartition(3))
    got = {r.doc_id: r.score for r in language_model.score_texts(frame(spark, asked), model).collect()}
    for i, text in asked:
        words = [None, *text.split(), None]
        assert got[i] == pytest.approx(sum(math.log10(probability(tuple(words[max(0, k - 2):k + 1]))) for k in range(1, len(words))))


def test_a_form_with_more_numbers_than_surrogates(spark):
    # Invented numbers: 60,000 of five free digits, of which surrogates have 59,049.
    n = F.col("id") + 10_000
    units = spark.range(60_000).select(F.concat(F.lit("phone:+1 "), F.substring(n.cast("string"), 1, 2), F.lit(" "), F.substring(n.cast("string"), 3, 3)).alias("unit"))
    got = pseudonyms.assign_surrogates(units, "key").agg(F.count("*"), F.count_distinct("unit"), F.count_distinct("surrogate")).first()
    assert tuple(got) == (60_000,) * 3
