"""Wide observation records: 1,657 positional text fields per CSV line.

Records stay as one ``array<string>`` column.  Per-position work (sentinel
decoding, statistics, encodings) is expressed either inside the row with
higher-order functions, or as ``posexplode`` followed by a filter and a
partial aggregate keyed by position, so each task emits at most one row per
position and nothing wide reaches a single task.

Positions are 1-based throughout; slot numbers of feature vectors are 0-based
(slot s holds field s + 1).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.functions.hashing import hash_fraction
from tarn.functions.numbers import decimal_number

FIELDS = 1657
HEADER_TOKEN = "SAMPLING_EVENT_ID"
LABEL_POSITION = 27
LAT_POSITION = 3
LON_POSITION = 4
CATEGORY_ARITY = 10

# Column roles by 1-based position; every position not listed is numeric.
SKIP_POSITIONS = [1, 2, 9, 10, 11, 12, 16, 18, 19, 954, 955, 956, 960, 961, 962, 963, 1017, 1018, 1019]
GEO_POSITIONS = [3, 4]
CATEGORICAL_POSITIONS = [964, 965, 966, *range(1020, 1085)]
# Positions removed by ``drop_columns``: fields 954, 955, 1017 and 1018.
DROPPED_POSITIONS = [954, 955, 1017, 1018]


def role_of(position: int) -> str:
    if position in SKIP_POSITIONS:
        return "skip"
    if position in GEO_POSITIONS:
        return "geo"
    if position == LABEL_POSITION:
        return "label"
    if position in CATEGORICAL_POSITIONS:
        return "categorical"
    return "numeric"


ROLES = [role_of(p) for p in range(1, FIELDS + 1)]


def roles_array(roles: list[str] = ROLES) -> Column:
    """The role of every position as a constant array (index 0 is position 1)."""
    return F.split(F.lit(",".join(roles)), ",")


def positions_with(*wanted: str, roles: list[str] = ROLES) -> list[int]:
    return [p for p, r in enumerate(roles, start=1) if r in wanted]


# ---------------------------------------------------------------- records


def split_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """(line_id, fields): every comma splits, no quoting, empty fields kept."""
    return lines.select("line_id", F.split(F.col(line_col), ",", -1).alias("fields"))


def _is_header(fields: Column) -> Column:
    return F.get(fields, 0) == HEADER_TOKEN


def observation_rows(lines: DataFrame, positions: list[int] | None = None, width: int = FIELDS) -> DataFrame:
    """(line_id, id, fields) per record: headers dropped, wrong widths rejected, one line per id.

    When several lines share an id the one with the smallest line_id wins;
    ``min_by`` aggregates partially on the map side.  Whole records are sorted
    and shuffled as their text, which is several times smaller than an array of
    its fields, and split afterwards.  With ``positions`` the ``fields`` column
    is a map that holds those fields only, so the shuffle does not carry the
    other ones; ``field`` reads either form.
    """
    fields = F.split("line", ",", -1)
    good = lines.filter(~_is_header(fields) & (F.size(fields) == width))
    kept = F.col("line")
    if positions is not None:
        kept = F.create_map(*[c for p in positions for c in (F.lit(p - 1), F.get(fields, p - 1))])
    first = (
        good.select("line_id", F.get(fields, 0).alias("id"), kept.alias("fields"))
        .groupBy("id")
        .agg(F.min("line_id").alias("line_id"), F.min_by("fields", "line_id").alias("fields"))
    )
    found = F.col("fields") if positions is not None else F.split("fields", ",", -1)
    return first.select("line_id", "id", found.alias("fields"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: non-header lines whose field count is not 1,657, with that count."""
    split = split_fields(lines)
    return split.filter(~_is_header(F.col("fields")) & (F.size("fields") != FIELDS)).select(
        "line_id", F.size("fields").alias("width")
    )


def header_names(lines: DataFrame) -> DataFrame:
    """(position, name) from the first header line by line_id."""
    headers = split_fields(lines).filter(_is_header(F.col("fields")))
    first = headers.agg(F.min_by("fields", "line_id").alias("fields"))
    return first.select(F.posexplode("fields").alias("pos0", "name")).select(
        (F.col("pos0") + 1).cast("int").alias("position"), "name"
    )


def column_roles(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """(position, name, role, arity) for positions 1..1657; arity is 10 for categorical columns."""
    positions = spark.range(1, FIELDS + 1).select(F.col("id").cast("int").alias("position"))
    role = F.element_at(roles_array(), F.col("position"))
    roles = positions.select("position", role.alias("role"))
    named = roles.join(header_names(lines), "position", "left")
    arity = F.when(F.col("role") == "categorical", F.lit(CATEGORY_ARITY)).cast("int")
    return named.select("position", "name", "role", arity.alias("arity"))


def drop_columns(lines: DataFrame, positions: list[int] = DROPPED_POSITIONS) -> DataFrame:
    """Every line with the given 1-based fields removed (those that exist), header lines included."""
    gone = F.array(*[F.lit(p - 1) for p in positions])
    kept = F.filter(F.split(F.col("line"), ",", -1), lambda x, i: ~F.array_contains(gone, i))
    return lines.select("line_id", F.array_join(kept, ",").alias("line"))


# ---------------------------------------------------------------- decoding


def decode(field: Column) -> Column:
    """Sentinel decoding: '?' is unknown (null), 'X' is 1, a decimal number is itself, other text null."""
    return F.when(field == "X", F.lit(1.0)).otherwise(decimal_number(field))


def label_value(field: Column, unknown: str = "drop") -> Column:
    """1 for 'X' or a positive number, 0 for a number <= 0, null (or 0 with ``unknown='zero'``) otherwise."""
    d = decode(field)
    label = F.when(d > 0, F.lit(1.0)).when(d.isNotNull(), F.lit(0.0))
    return F.coalesce(label, F.lit(0.0)) if unknown == "zero" else label


def field(position: int) -> Column:
    """The text at a 1-based position of a record."""
    return F.col("fields")[position - 1]


def label_rows(records: DataFrame, unknown: str = "drop") -> DataFrame:
    """(id, label) per record; unknown targets are dropped or labelled 0."""
    if unknown not in ("drop", "zero"):
        raise ValueError("unknown must be 'drop' or 'zero'")
    out = records.select("id", label_value(field(LABEL_POSITION), unknown).alias("label"))
    return out.filter(F.col("label").isNotNull()) if unknown == "drop" else out


def labelled_records(records: DataFrame, unknown: str = "drop") -> DataFrame:
    """Records with a ``label`` column added; other columns are kept."""
    out = records.withColumn("label", label_value(field(LABEL_POSITION), unknown))
    return out.filter(F.col("label").isNotNull()) if unknown == "drop" else out


def exploded(records: DataFrame, wanted: tuple[str, ...], roles: list[str] = ROLES) -> DataFrame:
    """(id, position, text) for every field whose column has one of the ``wanted`` roles."""
    cells = records.select("id", F.posexplode("fields").alias("pos0", "text"))
    role = F.element_at(roles_array(roles), F.col("pos0") + 1)
    position = (F.col("pos0") + 1).cast("int")
    return cells.filter(role.isin(*wanted)).select("id", position.alias("position"), "text")


def sentinel_decode(records: DataFrame) -> DataFrame:
    """(id, position, value) for numeric and label fields whose decoded value is neither null nor 0."""
    cells = exploded(records, ("numeric", "label"))
    value = decode(F.col("text"))
    return cells.select("id", "position", value.alias("value")).filter(F.col("value").isNotNull() & (F.col("value") != 0))


def geo_points(records: DataFrame) -> DataFrame:
    """(id, label, lat, lon) for records whose coordinates both decode; unknown targets labelled 0."""
    lat = decode(field(LAT_POSITION))
    lon = decode(field(LON_POSITION))
    return records.select(
        "id", label_value(field(LABEL_POSITION), "zero").alias("label"), lat.alias("lat"), lon.alias("lon")
    ).filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())


# ---------------------------------------------------------------- sampling


def sample_records(records: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Bernoulli sample by a portable hash of ``seed:id``: the same records in any engine or run."""
    return records.filter(hash_fraction(seed, "id") < F.lit(fraction * 2**32))


def sample_rows(df: DataFrame, fraction: float, seed: int, key: str | None = None) -> DataFrame:
    """Bernoulli sample: by a portable hash of ``seed:key`` when ``key`` is given, else Spark's sampler."""
    if key is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    return df.filter(hash_fraction(seed, key) < F.lit(fraction * 2**32))


def holdout_split(records: DataFrame, train: float = 0.7, seed: int = 1234) -> DataFrame:
    """(id, split): 'train' when the hash of ``seed:id`` falls below ``train`` of the range."""
    return records.select("id", split_part(train, seed).alias("split"))


def split_part(train: float = 0.7, seed: int = 1234, key: Column | str = "id") -> Column:
    """'train' or 'test' from a row's own ``key``."""
    return F.when(hash_fraction(seed, key) < F.lit(train * 2**32), "train").otherwise("test")


def kfold_split(records: DataFrame, k: int = 5, seed: int = 435345) -> DataFrame:
    """(id, fold): the hash of ``seed:id`` modulo k."""
    return records.select("id", fold_number(k, seed).alias("fold"))


def fold_number(k: int = 5, seed: int = 435345) -> Column:
    """The fold, 0 to k - 1, from a row's own ``id``."""
    return F.pmod(hash_fraction(seed, "id"), F.lit(k)).cast("int")


# ---------------------------------------------------------------- statistics


def missing_report(records: DataFrame, threshold: int = 5000) -> DataFrame:
    """(position, missing): positions with more than ``threshold`` fields equal to '?'."""
    cells = records.select(F.posexplode("fields").alias("pos0", "text")).filter(F.col("text") == "?")
    counts = cells.groupBy((F.col("pos0") + 1).cast("int").alias("position")).agg(F.count("*").alias("missing"))
    return counts.filter(F.col("missing") > threshold)


def column_means(records: DataFrame, rule: str = "fill", roles: list[str] = ROLES) -> DataFrame:
    """(position, mean) per numeric column.

    ``rule="fill"`` (the fill-value rule): '?' counts as 0; 'X', the text '0'
    and other text are left out.  ``rule="plain"``: the ordinary mean of the
    decoded values, unknowns left out and zeros counted.
    """
    if rule not in ("fill", "plain"):
        raise ValueError("rule must be 'fill' or 'plain'")
    spark = records.sparkSession
    cells = exploded(records, ("numeric",), roles)
    text = F.col("text")
    if rule == "fill":
        counted = F.when(text == "?", F.lit(0.0)).when(text == "0", F.lit(None)).otherwise(decimal_number(text))
    else:
        counted = decode(text)
    means = cells.select("position", counted.alias("v")).groupBy("position").agg(F.avg("v").alias("mean"))
    every = spark.createDataFrame([(p,) for p in positions_with("numeric", roles=roles)], "position int")
    return every.join(F.broadcast(means), "position", "left")


def column_modes(records: DataFrame, roles: list[str] = ROLES) -> DataFrame:
    """(position, mode) per categorical column: most frequent known non-zero value, ties to the smallest."""
    spark = records.sparkSession
    cells = exploded(records, ("categorical",), roles)
    value = decode(F.col("text"))
    counts = (
        cells.select("position", value.alias("value"))
        .filter(F.col("value").isNotNull() & (F.col("value") != 0))
        .groupBy("position", "value")
        .agg(F.count("*").alias("n"))
    )
    modes = counts.groupBy("position").agg(F.max_by("value", F.struct(F.col("n"), -F.col("value"))).alias("mode"))
    every = spark.createDataFrame([(p,) for p in positions_with("categorical", roles=roles)], "position int")
    return every.join(F.broadcast(modes), "position", "left")


def impute_values(records: DataFrame, means: DataFrame | None = None, modes: DataFrame | None = None) -> DataFrame:
    """(id, position, value): '?' replaced by the column mean (numeric) or mode (categorical).

    Without fill tables every '?' becomes 0 (and so gives no row).  The fill
    table has one row per column position, so it is broadcast.
    """
    spark = records.sparkSession
    if means is None or modes is None:
        fills = spark.createDataFrame([], "position int, fill double")
    else:
        fills = means.select("position", F.col("mean").alias("fill")).unionByName(
            modes.select("position", F.col("mode").alias("fill"))
        )
    return fill_unknown(records, fills).drop("filled")


def fill_unknown(records: DataFrame, fills: DataFrame) -> DataFrame:
    """(id, position, value, filled) per non-zero numeric or categorical value, '?' taking its position's fill.

    ``fills`` is (position, fill), one row per column position, so it is broadcast.
    """
    cells = exploded(records, ("numeric", "categorical")).join(F.broadcast(fills), "position", "left")
    unknown = F.col("text") == "?"
    value = F.when(unknown, F.col("fill")).otherwise(decode(F.col("text")))
    return cells.select("id", "position", value.alias("value"), unknown.alias("filled")).filter(F.col("value") != 0)


def category_code(text: Column, arity: int = CATEGORY_ARITY) -> Column:
    """The indicator that a category field sets: 0 for '?', the number for a whole number below ``arity``, else null."""
    d = decimal_number(text)
    whole = d.isNotNull() & (d == F.floor(d)) & (d >= 0) & (d < arity)
    return F.when(text == "?", F.lit(0)).when(whole, d.cast("int"))


def one_hot(records: DataFrame) -> DataFrame:
    """(id, position, slot): '?' sets slot 0, a whole number 0..9 sets its slot, anything else nothing."""
    cells = exploded(records, ("categorical",))
    slot = category_code(F.col("text"))
    return cells.select("id", "position", slot.alias("slot")).filter(F.col("slot").isNotNull())


# ---------------------------------------------------------------- features


def feature_values(cluster: Column | None = None) -> Column:
    """The 1,657-slot feature array of a record's ``fields``.

    Skip and label slots are 0.  Slots 2 and 3 hold latitude and longitude
    when both decode, else 0; with ``cluster`` slot 2 holds the cluster index
    and slot 3 is 0.  Numeric and categorical slots hold the decoded value,
    with unknown or unreadable text as 0.
    """
    roles = roles_array()
    lat = decode(field(LAT_POSITION))
    lon = decode(field(LON_POSITION))
    located = lat.isNotNull() & lon.isNotNull()
    if cluster is None:
        slot2 = F.when(located, lat).otherwise(F.lit(0.0))
        slot3 = F.when(located, lon).otherwise(F.lit(0.0))
    else:
        slot2 = F.when(located, cluster.cast("double")).otherwise(F.lit(0.0))
        slot3 = F.lit(0.0)

    def encode(x: Column, i: Column) -> Column:
        role = F.element_at(roles, i + 1)
        plain = F.coalesce(decode(x), F.lit(0.0))
        return (
            F.when(i == LAT_POSITION - 1, slot2)
            .when(i == LON_POSITION - 1, slot3)
            .when(role.isin("numeric", "categorical"), plain)
            .otherwise(F.lit(0.0))
        )

    return F.transform(F.col("fields"), encode)


def nonzero_slots(values: Column) -> Column:
    """Array of (slot, value) for non-zero slots; a single (-1, 0.0) when there are none."""
    pairs = F.transform(values, lambda v, i: F.struct(i.alias("slot"), v.alias("value")))
    kept = F.filter(pairs, lambda p: p["value"] != 0)
    empty = F.array(F.struct(F.lit(-1).alias("slot"), F.lit(0.0).alias("value")))
    return F.when(F.size(kept) > 0, kept).otherwise(empty)


def long_form(encoded: DataFrame, values_col: str = "values", keep: tuple[str, ...] = ("id", "label")) -> DataFrame:
    """(keep..., slot, value): one row per non-zero slot of each encoded record."""
    return encoded.select(*keep, F.explode(nonzero_slots(F.col(values_col))).alias("p")).select(
        *keep, F.col("p.slot").cast("int").alias("slot"), F.col("p.value").alias("value")
    )
