"""Replace personal data by invented data of the same kind and form.

Email addresses, IP addresses, phone and card numbers and names of people get
surrogates derived from a secret key. People are recognised by a title, and from
then on by their names alone, anywhere in the same document. Equal data get equal surrogates wherever
they stand, different data different ones: surrogates that collide with each
other or with data of the corpus are drawn again.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cobble.session import checkpointed
from cobble.sources.tables import read_table

MALE, FEMALE = ("Mr", "Herr", "Monsieur", "Señor", "Signor"), ("Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "Signora")

# Letters, and apostrophes and hyphens inside a name, but not the 's behind it.
NAME = r"\p{Lu}(?:\p{L}|['-](?=\p{L}{2}))+"

NUMBERS = "|".join([
    r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)",
    # Phone numbers: international in groups of two digits, then of three and four; (555) 123-4567;
    # 555-123-4567; 01 23 45 67 89; 0171 1234567, (030) 123 4567 and 020 7946 0958; 01711234567.
    r"(?<!\w)\+\d{1,3}[ .-]?(?:\(0\) ?)?\d{1,3}(?:[ .-]\d{2}){3,4}(?![\w]|[ .-]\d)",
    r"(?<!\w)(?:\+\d{1,3}[ .-]?)(?:\(0\) ?)?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{3,4}){1,2}(?!\w)",
    r"(?<!\w)\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\w)",
    r"(?<![\w.,+-])[2-9]\d{2}(?<by>[ .-])\d{3}\k<by>\d{4}(?![\w]|[.,-]\d)",
    r"(?<![\w.,+-])0[1-9](?<two>[ .-])\d{2}(?:\k<two>\d{2}){3}(?![\w]|[.,-]\d)",
    r"(?<![\w.,+-])(?:\(0[1-9]\d{1,3}\) ?|0[1-9]\d{1,3}(?: ?[/-] ?| ))(?:\d{3,4}[ -]?\d{3,4}|\d{2}(?: \d{2}){2,3})(?![\w]|[.,-]\d)",
    r"(?<![\w.,+-])0[1-9]\d{8,9}(?![\w]|[.,-]\d)",
    r"(?<![\w.,-])\d(?:[ -]?\d){12,18}(?![\w]|[.,-]\d)",
])

# All data starts at the start of a word; its first character tells which forms to try.
PATTERN = r"(?<!\w)(?:" + "|".join([
    r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    r"(?=[\d+(])(?:" + NUMBERS + ")",
    "(?=[" + "".join(sorted({t[0] for t in MALE + FEMALE})) + "])(?:" + "|".join(MALE + FEMALE) + r")\.? " + NAME + "(?: " + NAME + ")?",
]) + ")"

# Names that titles introduce among the findings, longer ones before their beginnings.
INTRODUCED = r"""
reverse(array_sort(array_distinct(flatten(transform(filter(found, x -> x rlike '^\\p{L}+[.]? ' and not contains(x, '@')), x -> slice(split(x, ' '), 2, 2))))))
"""

# Syllables of invented names by script, and endings of given names by gender.
SYLLABLES = {"latin": "ba da fe ga ka la mi no pe ra so ta ve wi ze lo".split(), "cyrillic": "ба да ве га ка ла ми но пе ра со та фе ви зе ло".split()}
ENDINGS = {"latin": {"male": "rdo", "female": "lia", "family": "rsen"}, "cyrillic": {"male": "слав", "female": "лия", "family": "енко"}}

# Each unit is ``kind:value``. A titled name has one unit for each of its words,
# so that a family keeps its name with and without given names.
UNITS = f"""
flatten(transform(found, x -> case
  when contains(x, '@') then array(concat('email:', x))
  when x rlike '^[0-9]+([.][0-9]+){{3}}$' then array(concat('address:', x))
  when x rlike '^[+(]' or x rlike '^([^0-9]*[0-9]){{1,12}}[^0-9]*$' then array(concat('phone:', x))
  when x rlike '^[0-9]' then array(concat('card:', x))
  when not contains(x, ' ') then array()
  else transform(slice(split(x, ' '), 2, 2), (w, i) -> concat(case
    when i = size(split(x, ' ')) - 2 then 'family:'
    when rtrim('.', split(x, ' ')[0]) in ({", ".join(repr(t) for t in FEMALE)}) then 'female:' else 'male:' end, w)) end))
"""
REPLACED = """
transform(found, x -> case
  when contains(x, '@') then names[concat('email:', x)]
  when x rlike '^[0-9]+([.][0-9]+){3}$' then names[concat('address:', x)]
  when x rlike '^[+(]' or x rlike '^([^0-9]*[0-9]){1,12}[^0-9]*$' then names[concat('phone:', x)]
  when x rlike '^[0-9]' then names[concat('card:', x)]
  else array_join(transform(split(x, ' '), (w, i) -> if(i = 0 and contains(x, ' '), w,
    coalesce(if(i = size(split(x, ' ')) - 1, names[concat('family:', w)], null), names[concat('female:', w)], names[concat('male:', w)], w))), ' ') end)
"""


def surrogate(key: str):
    """Surrogate of ``kind`` and ``value`` for the given ``attempt``."""
    value, attempt = F.col("value"), F.col("attempt")
    keyed = lambda what: F.sha2(F.concat_ws(":", F.lit(key), "kind", what, attempt.cast("string")), 256)
    byte = lambda i: F.conv(F.substring(keyed(value), 2 * i + 1, 2), 16, 10).cast("int")
    digits, letters = F.translate(keyed(value), "abcdef0", "1234567"), F.translate(keyed(value), "0123456789", "ghijklmnop")
    # Character by character: digits stay digits, letters stay letters in their case.
    like = lambda text: F.array_join(F.transform(F.split(text, ""), lambda c, i: F.when(c.rlike("[0-9]"), F.substring(digits, i % 64 + 1, F.lit(1)))
                        .when(c.rlike(r"\p{Lu}"), F.upper(F.substring(letters, i % 64 + 1, F.lit(1))))
                        .when(c.rlike(r"\p{L}"), F.substring(letters, i % 64 + 1, F.lit(1))).otherwise(c)), "")
    more = F.when(attempt > 2, F.substring(letters, F.lit(33), attempt)).otherwise("")
    host = F.sha2(F.concat(F.lit(key), F.substring_index(value, "@", -1)), 256)
    email = F.concat(like(F.substring_index(value, "@", 1)), more, F.lit("@m"), F.substring(host, 1, 10), F.lit(".example.com"))
    address = F.concat_ws(".", 240 + byte(0) % 15, byte(1), byte(2), byte(3))
    # The country code stays, or the zero before an area code.
    code = F.regexp_extract("value", r"^(\+\d{1,3}(?=\D)|\(?0)?", 0)
    # A form with more numbers than surrogates gets longer ones.
    longer = F.when(attempt > 4, F.substring(digits, F.lit(41), attempt - 4)).otherwise("")
    phone = F.concat(code, like(value.substr(F.length(code) + 1, F.length(value))), longer)
    # Card numbers keep their first digit and end in a valid check digit.
    body = F.concat(F.substring("value", 1, 1), like(F.expr("substring(value, 2, length(value) - 2)")))
    doubled = F.aggregate(F.split(F.reverse(F.regexp_replace(body, "[^0-9]", "")), ""), F.struct(F.lit(0).alias("sum"), F.lit(2).alias("by")),
                          lambda a, d: F.struct((a["sum"] + F.floor(d.cast("int") * a["by"] / 10).cast("int") + d.cast("int") * a["by"] % 10).alias("sum"), (3 - a["by"]).alias("by")))
    card = F.concat(body, ((10 - doubled["sum"] % 10) % 10).cast("string"))

    def name(script, kind):
        part = lambda i: F.element_at(F.array(*map(F.lit, SYLLABLES[script])), byte(i) % 16 + 1)
        extra = F.array_join(F.slice(F.array(*(part(i) for i in range(4, 20))), 1, attempt), "")
        return F.concat(F.initcap(F.concat(part(0), part(1), part(2), extra)), F.lit(ENDINGS[script][kind]))

    person = F.coalesce(*(F.when((F.col("kind") == kind) & value.rlike(r"\p{IsCyrillic}") if s == "cyrillic" else F.col("kind") == kind, name(s, kind))
                          for s in ("cyrillic", "latin") for kind in ("male", "female", "family")))
    kind = F.col("kind")
    return F.when(kind == "email", email).when(kind == "address", address).when(kind == "phone", phone).when(kind == "card", card).otherwise(person)


def assign_surrogates(units: DataFrame, key: str) -> DataFrame:
    """``(unit, surrogate)`` for distinct ``unit``s, no surrogate twice and none equal to a value of a unit.

    Losers of a collision draw again, until there are none.
    """
    parts = units.select("unit", F.substring_index("unit", ":", 1).alias("kind"), F.expr("substring(unit, instr(unit, ':') + 1)").alias("value"))
    pending = parts = checkpointed(parts)
    taken, done, attempt = parts.select(F.col("value").alias("surrogate")), None, 0
    while True:
        drawn = pending.withColumn("attempt", F.lit(attempt)).select("unit", "kind", "value", surrogate(key).alias("surrogate"))
        free = drawn.join(taken, "surrogate", "left_anti")
        won = checkpointed(free.groupBy("surrogate").agg(F.min("unit").alias("unit")).select("unit", "surrogate"))
        done = won if done is None else done.unionByName(won)
        pending = checkpointed(pending.join(won, "unit", "left_anti"))
        if pending.isEmpty():
            return done
        taken, attempt = taken.unionByName(won.select("surrogate")), attempt + 1


def pseudonymize(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, text_col, n_replaced)``: each row's text with personal data replaced.

    ``n_replaced`` counts the places. Texts without personal data come back as
    they are, NULL as NULL; repeated rows and NULL keys give one row each; other
    columns are ignored. A run's surrogates depend on ``key`` and, where
    surrogates collide, on the other data of the corpus.
    """
    rows = docs.select(F.col(id_col).alias("row"), F.col(text_col).alias("text"))
    found = rows.withColumn("found", F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0)))
    with_data, clean = found.filter(F.size("found") > 0), found.filter(F.coalesce(F.size("found"), F.lit(0)) <= 0)
    # Where titles introduce people, their names are looked for by themselves, too.
    alone = F.concat(F.lit(PATTERN + r"|(?<![\p{L}\p{N}_])(?=\p{Lu})(?:"), F.array_join("people", "|"), F.lit(r")(?![\p{L}\p{N}_])"))
    with_data = with_data.withColumn("people", F.expr(INTRODUCED)).withColumn("pattern", F.when(F.size("people") > 0, alone).otherwise(PATTERN))
    with_data = with_data.withColumn("found", F.when(F.size("people") > 0, F.regexp_extract_all("text", "pattern", F.lit(0))).otherwise(F.col("found")))
    lists = checkpointed(with_data.select("found").distinct())
    units = lists.select("found", F.explode(F.array_distinct(F.expr(UNITS))).alias("unit"))
    names = assign_surrogates(units.select("unit").distinct(), key)
    new = (units.join(names, "unit").groupBy("found").agg(F.map_from_entries(F.collect_list(F.struct("unit", "surrogate"))).alias("names"))
           .select("found", F.expr(REPLACED).alias("new")))
    between = F.split("text", F.col("pattern"), -1)
    text = F.array_join(F.flatten(F.zip_with(between, "new", lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    replaced = with_data.join(new, "found").select("row", text.alias("text"), F.size("found").alias("n_replaced"))
    return clean.select("row", "text", F.lit(0).alias("n_replaced")).unionByName(replaced).toDF(id_col, text_col, "n_replaced")


def document_pseudonyms(spark: SparkSession, sf_dir: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data replaced.

    Who knows ``key`` can compute the surrogates of guessed names. Without one, a new
    random key is used and forgotten; pass your own secret to get the same surrogates again.
    """
    return pseudonymize(read_table(spark, sf_dir, "documents"), key or token_hex(32))
