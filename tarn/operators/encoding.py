"""An encoder from text fields to feature vectors that is saved and loaded together with its model.

The layout of a table is data: one role for each field ("numeric", "categorical", "geo", "label" or "skip").  Fill
values for unknown fields are learned once, from training records, and are part of the encoder, so that new records
are encoded exactly as the training ones, one record at a time.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.feature import VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.operators import observations as ob


class RecordEncoder(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds a ``features`` vector to records with a ``fields`` array of texts.

    Every field has a slot.  Numeric and categorical fields give their decoded number, with the field's fill value
    for '?' and 0 for other text; geo fields count only if all of them are known; the rest stays 0.  With ``arity``
    a categorical field has so many indicator slots instead, and '?' sets the first one.
    """

    roles = Param(Params._dummy(), "roles", "role of each field", TypeConverters.toListString)
    fills = Param(Params._dummy(), "fills", "value of each field where it is unknown", TypeConverters.toListFloat)
    arity = Param(Params._dummy(), "arity", "indicator slots of a categorical field, 0 for none", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, roles: list[str] | None = None, fills: list[float] | None = None, arity: int = 0):
        super().__init__()
        self._setDefault(arity=0)
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def slots(self) -> list[tuple[int, int, int | None]]:
        """(slot, position, code) for every slot of the vector; code is null outside indicator slots."""
        arity, found = self.getOrDefault("arity"), []
        for position, role in enumerate(self.getOrDefault("roles"), start=1):
            codes = range(arity) if arity and role == "categorical" else (None,)
            found += [(len(found) + k, position, code) for k, code in enumerate(codes)]
        return found

    def values(self) -> Column:
        """The slots of a record's ``fields`` as an array of doubles."""
        roles, arity = self.getOrDefault("roles"), self.getOrDefault("arity")
        role_of = ob.roles_array(roles)
        fill_of = F.split(F.lit(",".join(map(repr, self.getOrDefault("fills")))), ",").cast("array<double>")
        places = [ob.decode(F.get("fields", p - 1)).isNotNull() for p in ob.positions_with("geo", roles=roles)]
        located = F.lit(True)
        for known in places:
            located = located & known

        def number(x: Column, i: Column) -> Column:
            role = F.get(role_of, i)
            plain = F.when(x == "?", F.get(fill_of, i)).otherwise(F.coalesce(ob.decode(x), F.lit(0.0)))
            return (
                F.when(role.isin("numeric", "categorical"), plain)
                .when((role == "geo") & located, ob.decode(x))
                .otherwise(F.lit(0.0))
            )

        if not arity:
            return F.transform("fields", number)

        def spread(x: Column, i: Column) -> Column:
            code = ob.category_code(x, arity)
            marks = F.transform(F.sequence(F.lit(0), F.lit(arity - 1)), lambda c: c.eqNullSafe(code).cast("double"))
            return F.when(F.get(role_of, i) == "categorical", marks).otherwise(F.array(number(x, i)))

        return F.flatten(F.transform("fields", spread))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        dense = dataset.withColumn("_dense", array_to_vector(self.values()))
        # The hint spares the assembler a look at the first row, which a stream does not have.
        sized = VectorSizeHint(inputCol="_dense", size=len(self.slots()), handleInvalid="optimistic").transform(dense)
        return VectorAssembler(inputCols=["_dense"], outputCol="features").transform(sized).drop("_dense")


def fit_encoder(
    records: DataFrame, roles: list[str] = ob.ROLES, arity: int = 0, fill_categories: bool = True
) -> RecordEncoder:
    """An encoder with the means of numeric and the modes of categorical fields of ``records`` as fill values.

    A field without a known value is filled with 0, as are categorical fields without ``fill_categories``.
    """
    known = ob.column_means(records, roles=roles).select("position", F.col("mean").alias("fill"))
    if fill_categories:
        known = known.unionByName(ob.column_modes(records, roles=roles).withColumnRenamed("mode", "fill"))
    by_position = {row["position"]: row["fill"] for row in known.collect()}  # a row for each field
    fills = [by_position.get(p) or 0.0 for p in range(1, len(roles) + 1)]
    return RecordEncoder(roles=roles, fills=fills, arity=arity)


def slot_table(spark: SparkSession, encoder: RecordEncoder, names: DataFrame) -> DataFrame:
    """(slot, position, code, name) of an encoder's vectors; ``names`` has the (position, name) of its fields."""
    slots = spark.createDataFrame(encoder.slots(), "slot int, position int, code int")
    return slots.join(F.broadcast(names.select("position", "name")), "position", "left").select(
        "slot", "position", "code", "name"
    )
