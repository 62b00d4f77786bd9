"""Finding and masking personal data: e-mail addresses, IP addresses, card and phone numbers.

Strict patterns and checks (number ranges, check digits) find the plain forms.
Looser patterns propose further spans, which may overlap: phone numbers without
a country code or with 00 before it, e-mail addresses written out, IPv6 addresses,
and card numbers with other marks between their digits. A model of boosted shallow
trees scores each proposal by its format and the words before it; only those
above a calibrated threshold are added.

Everything that touches the texts is an SQL expression. The trees are fitted on
examples made up here and become lookup tables inside such an expression.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invsync.llm.boosting import PAIR_BINS, AdditiveModel

KINDS = ("email", "ip", "card", "phone")

# Possessive repeats and the looks behind keep the time linear on long runs of
# letters or digits; they find the same spans as the plain patterns.
_NAME = "[A-Za-z0-9._%+-]"
_PATTERNS = {
    "email": rf"(?={_NAME})(?:\G|(?<!{_NAME})){_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?=[0-9])(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?=[0-9])(?<![0-9])(?=(?:[0-9][ -]?){12}[0-9])[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_DIGITS = "regexp_replace(x.found, '[^0-9]', '')"
_PART = "0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
_DOUBLED = "array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)"
_LUHN = (
    f"aggregate(sequence(1, length({_DIGITS})), 0, (sum, i) -> sum + "
    f"CASE WHEN i % 2 = 1 THEN int(substr(reverse({_DIGITS}), i, 1)) ELSE {_DOUBLED}[int(substr(reverse({_DIGITS}), i, 1))] END) % 10 = 0"
)
_CHECKS = {
    "email": "true",
    "ip": rf"x.found RLIKE r'^{_PART}(\.{_PART}){{3}}$'",
    "card": f"length({_DIGITS}) BETWEEN 13 AND 19 AND {_LUHN}",
    "phone": f"length({_DIGITS}) BETWEEN 9 AND 15",
}

#: Proposals of further spans, by the kind they would have.
_PROPOSALS = [
    ("phone", r"(?=[(0-9])(?<![0-9+.(/-])\(?[0-9]{2,5}\)?(?:[ ./-]{1,2}[0-9]{2,5}){1,4}(?![0-9])"),
    ("phone", r"(?=[0(])(?<![0-9+.(/-])(?:\(0[0-9]{1,4}\)|0[0-9]{1,4}) ?[/-]? ?[0-9]{5,9}(?![0-9])"),
    ("email", r"(?i)[a-z0-9._%+-]{1,64}+ ?(?:\[at\]|\(at\)) ?[a-z0-9-]{1,63}+(?: ?(?:\[dot\]|\(dot\)|\.) ?[a-z0-9-]{1,63}+)++"),
    ("phone", r"(?=00)(?<![0-9+.,(/-])00[ -]?[1-9][0-9]{0,2}(?:[ ./-]{1,2}\(?[0-9]{1,9}\)?){1,5}(?![0-9])"),
    ("ip", r"(?i)(?<![0-9a-f:])(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}(?![0-9a-f:])"),
    ("card", r"(?=[0-9])(?<![0-9])[0-9]{4}([._/])[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}(?![0-9])"),
]
_BEFORE = 24
_FEATURES = [
    "double(x.kind = 'email')",
    "double(x.kind = 'ip')",
    f"CASE WHEN x.kind = 'card' THEN 1D + double({_LUHN}) ELSE 0D END",
    "double(x.found LIKE '00%')",
    f"double(length({_DIGITS}))",
    "double(size(split(x.found, '[^0-9]+')))",
    "double(x.found LIKE '(%')",
    "double(length(regexp_replace(x.found, '[^./]', '')))",
    "double(x.found RLIKE '^\\\\(?[0-9]{3}\\\\)?[ .-]{1,2}[0-9]{3}[ .-][0-9]{4}$')",
    "double(x.before RLIKE '(?i)\\\\b(tel|phone|call|fax|mobile|cell|telefon|t[eé]l[eé]phone|tel[eé]fono)[a-z]*[.: ]*$')",
    "double(x.before RLIKE '(?i)\\\\b(order|invoice|isbn|version|no|nr|id|ref|page|year|article|date)[a-z]*[.:# ]*$')",
]
#: Precision that proposals above the threshold have on examples kept from fitting.
PRECISION = 0.99


_SPANS = "cast(array() AS array<struct<kind: string, start: int, `end`: int, found: string, before: string>>)"


def _located(frame: DataFrame, into: str, patterns: list[tuple[str, str]], text: str, needs: dict[str, str] | None = None) -> DataFrame:
    """``frame`` with the column ``into``: ``kind, start, end, found, before`` of every match, in code points.

    Matches of a pattern are extracted first; only texts that have some are
    split at them, and the lengths of the parts give the positions. ``needs``
    names a sign that every match of a kind has.
    """
    matches = [F.regexp_extract_all(F.col(text), F.lit(pattern), F.lit(0)) for _, pattern in patterns]
    matches = [F.when(F.contains(F.col(text), F.lit(needs[kind])), m) if kind in (needs or {}) else m for (kind, _), m in zip(patterns, matches)]
    frame = frame.select("*", *[m.alias(f"matches_{k}") for k, m in enumerate(matches)])
    spans = []
    for k, (kind, pattern) in enumerate(patterns):
        frame = frame.withColumn(f"gaps_{k}", F.when(F.size(f"matches_{k}") > 0, F.split(F.col(text), pattern, -1)))
        spans.append(
            f"""CASE WHEN size(matches_{k}) > 0 THEN aggregate(
              sequence(0, size(matches_{k}) - 1), named_struct('at', 0, 'all', {_SPANS}),
              (seen, i) -> named_struct(
                'at', seen.at + length(gaps_{k}[i]) + length(matches_{k}[i]),
                'all', concat(seen.all, array(named_struct(
                  'kind', '{kind}', 'start', seen.at + length(gaps_{k}[i]), 'end', seen.at + length(gaps_{k}[i]) + length(matches_{k}[i]),
                  'found', matches_{k}[i], 'before', right(gaps_{k}[i], {_BEFORE}))))),
              seen -> seen.all) ELSE {_SPANS} END"""
        )
    names = [name for k in range(len(patterns)) for name in (f"matches_{k}", f"gaps_{k}")]
    return frame.withColumn(into, F.expr(f"concat({', '.join(spans)})")).drop(*names)


def _card(digits: str, off: int, mark: str) -> str:
    """15 digits and a check digit that is wrong by ``off``, in groups of four."""
    doubled = [int(d) * 2 for d in digits[::2]]
    total = sum(d - 9 * (d > 9) for d in doubled) + sum(map(int, digits[1::2]))
    whole = f"{digits}{(-total + off) % 10}"
    return mark.join(whole[n : n + 4] for n in range(0, 16, 4))


def _examples(count: int = 4500, seed: int = 5) -> list[tuple[str, float]]:
    """Made-up sentences with one number or address each, and whether it is personal."""
    rng = np.random.default_rng(seed)
    digits = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    pick = lambda *options: options[rng.integers(len(options))]
    out = []
    for _ in range(count):
        shape = rng.integers(15)
        lead = pick("", "tel ", "phone: ", "call ", "fax ", "mobile: ") if shape < 5 or shape == 10 else pick("", "order ", "invoice no ", "version ", "isbn ", "page ", "of the ")
        found = [
            lambda: f"({digits(3)}) {digits(3)}-{digits(4)}",
            lambda: f"{digits(3)}-{digits(3)}-{digits(4)}",
            lambda: f"0{digits(3)} {digits(6)}",
            lambda: f"0{digits(2)}/{digits(7)}",
            lambda: f"{pick('ann', 'bo', 'kim')}{pick('', digits(2))}{pick(' [at] ', '(at)', ' (at) ')}mail{pick('.', ' [dot] ', '(dot)')}example",
            lambda: f"{rng.integers(10, 29)}.{rng.integers(10, 13)}.{rng.integers(1990, 2030)}",
            lambda: f"{rng.integers(1990, 2030)}-{rng.integers(10, 13)}-{rng.integers(10, 29)}",
            lambda: f"{digits(2)} {digits(3)}",
            lambda: f"{digits(4)} {digits(4)} {digits(4)} {digits(4)}",
            lambda: f"978-{digits(2)}-{digits(4)}-{digits(3)}",
            lambda: f"00{rng.integers(1, 999)} {digits(2)} {digits(7)}",
            lambda: f"00{rng.integers(1, 999)} {digits(2)} {digits(7)}",
            lambda: ":".join(f"{n:x}" for n in rng.integers(0, 1 << 16, 8)),
            lambda: _card(digits(15), 0, pick(".", "_", "/")),
            lambda: _card(digits(15), int(rng.integers(1, 10)), pick(".", "_", "/")),
        ][shape]()
        # Without a word that says so, digits and blanks alone are no phone number.
        personal = shape < 5 and (shape != 2 or lead != "") or shape in (10, 12, 13) or shape == 11 and lead == ""
        out.append((f"see {lead}{found} for more", float(personal)))
    return out


def _features() -> Column:
    return F.expr(f"transform(proposals, x -> struct(x.kind, x.start, x.end, array({', '.join(_FEATURES)}) AS features))")


def fitted_proposals(spark: SparkSession) -> tuple[AdditiveModel, float]:
    """The trees, and the least score at which proposals reach the wanted precision."""
    examples = spark.createDataFrame(_examples(), "text string, personal double")
    rows = _located(examples, "proposals", _PROPOSALS, "text").select("personal", F.explode(_features()).alias("x")).select("personal", "x.features").toArrow().to_pandas()
    features, personal = np.stack(rows["features"].to_list()), rows["personal"].to_numpy()
    fitting = np.arange(len(rows)) % 3 > 0
    model = AdditiveModel(features[fitting], personal[fitting], rounds=60)
    scores, right = model.scores(features[~fitting]), personal[~fitting]
    order = np.argsort(-scores, kind="stable")
    precise = np.cumsum(right[order]) >= PRECISION * np.arange(1, len(order) + 1)
    return model, max(0.9, float(scores[order][precise][-1])) if precise.any() else 1.1


def _score(model: AdditiveModel) -> str:
    """The model as an SQL expression over ``x.features``."""
    bins = ["+".join([f"int(x.features[{k}] >= {edge!r}D)" for edge in edges.tolist()] or ["0"]) for k, edges in enumerate(model.edges)]
    numbers = lambda table: "array(" + ",".join(f"{value:.6f}D" for value in table) + ")"
    terms = [f"{numbers(table[: len(edges) + 1])}[{of}]" for table, edges, of in zip(model.tables, model.edges, bins)]
    coarse = [f"int(({of}) * {times} DIV {by})" for of, (times, by) in zip(bins, map(model.coarse_bins, range(len(bins))))]
    terms += [f"{numbers(table)}[{coarse[a]} * {PAIR_BINS} + {coarse[b]}]" for a, b, table in model.pairs]
    return f"1 / (1 + exp(-({model.base!r}D + {' + '.join(terms)})))"


def with_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with two more columns, ``plain`` and ``spans``: arrays of ``kind, start, end``.

    ``plain`` has what the strict patterns find and ``spans`` also what the
    model adds, sorted by kind (e-mail, IP, card, phone) and start. Positions
    count code points of the whole text, the end is exclusive. Null and empty
    texts have none. Columns of these names are replaced.
    """
    model, threshold = fitted_proposals(docs.sparkSession)
    rest = [name for name in docs.columns if name not in ("plain", "spans")]
    order = "array('" + "','".join(KINDS) + "')"
    found = docs.select(F.struct(*rest).alias("row"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("searched"))
    # Most texts lack the one character that these patterns need.
    found = _located(found, "found", list(_PATTERNS.items()), "searched", {"email": "@", "phone": "+"})
    checks = " OR ".join(f"x.kind = '{kind}' AND {check}" for kind, check in _CHECKS.items())
    found = found.withColumn("plain", F.expr(f"transform(filter(found, x -> {checks}), x -> struct(x.kind, x.start, x.end))")).drop("found")
    found = _located(found, "proposals", _PROPOSALS, "searched", {"ip": ":"})
    found = found.withColumn("proposals", F.expr("filter(proposals, x -> NOT exists(plain, y -> y.start < x.end AND x.start < y.end))"))
    found = found.withColumn("proposals", _features())
    found = found.withColumn("proposals", F.expr(f"filter(transform(proposals, x -> struct(x.kind, x.start, x.end, {_score(model)} AS score)), x -> x.score >= {threshold!r}D)"))
    # Of overlapping proposals the best one stays, then the first, then the longest.
    better = "struct(y.score, -y.start, y.end) > struct(x.score, -x.start, x.end)"
    added = F.expr(
        f"transform(filter(proposals, x -> NOT exists(proposals, y -> y.start < x.end AND x.start < y.end AND {better})), x -> struct(x.kind, x.start, x.end))"
    )
    by_kind = f"transform(array_sort(transform(array_distinct(added), x -> struct(array_position({order}, x.kind) AS k, x.start, x.end, x.kind))), x -> struct(x.kind, x.start, x.end))"
    return found.select("row", "plain", F.when(F.size("proposals") > 0, F.concat("plain", added)).otherwise(F.col("plain")).alias("added")).select(
        "row.*", "plain", F.when(F.size("added") > F.size("plain"), F.expr(by_kind)).otherwise(F.col("added")).alias("spans")
    )


def masked(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind, as ``[email]``; overlapping spans become one."""
    parts = """
        concat(
          array_join(transform(ordered, (x, i) -> concat(
            substring(text, reached[i] + 1, greatest(0, x.start - reached[i])),
            CASE WHEN x.start >= reached[i] THEN concat('[', x.kind, ']') ELSE '' END)), ''),
          substring(text, reached[size(ordered)] + 1))"""
    named = docs.select(F.struct("*").alias("row"), F.col(text_column).cast("string").alias("text"))
    marked = with_personal_data(named, "text")
    marked = marked.withColumn("ordered", F.expr("array_sort(transform(spans, x -> struct(x.start, x.end, x.kind)))"))
    marked = marked.withColumn("reached", F.expr("transform(sequence(0, size(ordered)), i -> coalesce(array_max(transform(slice(ordered, 1, i), x -> x.end)), 0))"))
    text = F.when(F.size("spans") > 0, F.expr(parts)).otherwise(F.col("text")).alias(text_column)
    return marked.select(*[text if name == text_column else F.col(f"row.`{name}`") for name in docs.columns])


def _listed(column: str) -> Column:
    return F.expr(f"array_join(transform({column}, x -> concat(x.kind, ':', x.start, ':', x.end)), ',')")


def personal_data_job(spark: SparkSession, root: str) -> DataFrame:
    """How much personal data every whole text of ``documents`` has, and where."""
    found = with_personal_data(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    counts = [F.expr(f"cast(size(filter(spans, x -> x.kind = '{kind}')) AS bigint)").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed("plain"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
