"""Code sets and their routing to event domains.

A code set is a small table ``(codetype, code)``. Each code type belongs to
one event domain and, for diagnoses, procedures, labs and vaccines, names a
vocabulary tag that the event table stores in its type column. The prefix of
the type decides; a type of no known family is an error.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CODESET_SCHEMA = T.StructType([T.StructField("codetype", T.StringType()),
                               T.StructField("code", T.StringType())])
CONCEPT_SET_SCHEMA = T.StructType([T.StructField("concept_id", T.LongType()),
                                   T.StructField("concept_name", T.StringType()),
                                   T.StructField("concept_code", T.StringType()),
                                   T.StructField("vocabulary_id", T.StringType())])


class UnknownCodeTypeError(ValueError):
    """A code set holds code types that no event domain handles."""


# Code-type families: the prefix of a code type names the event domain its codes are matched in.
# Diagnosis, procedure, lab and vaccine types end in the vocabulary tag stored in the event table.
DOMAIN_BY_PREFIX = {"DX": "diagnosis", "PX": "procedures", "RX": "medication", "PR": "medication",
                    "MA": "medication", "LB": "lab_result_cm", "OC": "obs_clin", "VX": "immunization",
                    "DTH": "death"}
TAGGED_PREFIXES = ["DX", "PX", "LB", "VX"]


def domain_of(codetype: str) -> str | None:
    """Event domain of a code type by its family prefix; None for an unknown family."""
    if codetype == "DTH":
        return "death"
    return DOMAIN_BY_PREFIX.get(codetype[:2]) if codetype and len(codetype) > 2 else None


def vocab_tag_of(codetype: str) -> str:
    return codetype[-2:] if codetype[:2] in TAGGED_PREFIXES else ""


def domain_column(codetype):
    """Spark expression of ``domain_of`` for a code-type column."""
    prefix = F.substring(codetype, 1, 2)
    expr = F.when(codetype == "DTH", F.lit("death"))
    for p, dom in DOMAIN_BY_PREFIX.items():
        if p != "DTH":
            expr = expr.when((prefix == p) & (F.length(codetype) > 2), F.lit(dom))
    return expr


def route_codesets(codeset: DataFrame) -> DataFrame:
    """One row per code type of ``codeset``: codetype, domain, vocab_tag, n_codes (distinct codes).

    Rows with a null type or code are ignored. Raises ``UnknownCodeTypeError``
    naming every code type outside the known families. The code set is read
    once: its routes, a row for each code type, pass through the driver.
    """
    t = F.col("codetype")
    per_type = (codeset.where(t.isNotNull() & F.col("code").isNotNull())
                .groupBy("codetype").agg(F.count_distinct("code").alias("n_codes")))
    routed = per_type.withColumns({
        "domain": domain_column(t),
        "vocab_tag": F.when(F.substring(t, 1, 2).isin(TAGGED_PREFIXES) & (F.length(t) > 2),
                            F.substring(t, -2, 2)).otherwise(F.lit(""))})
    routed = routed.select("codetype", "domain", "vocab_tag", F.col("n_codes").cast("long"))
    routes = routed.collect()
    unknown = sorted(r.codetype for r in routes if r.domain is None)
    if unknown:
        raise UnknownCodeTypeError(f"code types with no known domain: {', '.join(unknown)}")
    return codeset.sparkSession.createDataFrame(routes, routed.schema)


def route_by_crosswalk(codeset: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Like ``route_codesets``, but a crosswalk (codetype, table, pcornet_vocab_type) alone decides domain and tag.

    Raises ``UnknownCodeTypeError`` naming every code type that the crosswalk lacks, or routes to a table that holds no
    coded events, and ``ValueError`` for types that it routes in two ways.
    """
    counted = (codeset.where(F.col("codetype").isNotNull() & F.col("code").isNotNull())
               .groupBy("codetype").agg(F.count_distinct("code").cast("long").alias("n_codes")))
    ways = crosswalk.groupBy("codetype").agg(F.collect_set(F.struct(
        F.col("table").alias("domain"), F.coalesce("pcornet_vocab_type", F.lit("")).alias("vocab_tag"))).alias("ways"))
    routed = counted.join(ways, "codetype", "left").select("codetype", "ways", "n_codes").collect()  # a row for each code type
    if lacking := sorted(r.codetype for r in routed if not r.ways or r.ways[0].domain not in DOMAIN_BY_PREFIX.values()):
        raise UnknownCodeTypeError(f"code types without a table in the crosswalk: {', '.join(lacking)}")
    if unclear := sorted(r.codetype for r in routed if len(r.ways) > 1):
        raise ValueError(f"code types with several routes in the crosswalk: {', '.join(unclear)}")
    return codeset.sparkSession.createDataFrame([(r.codetype, *r.ways[0], r.n_codes) for r in routed],
                                                "codetype string, domain string, vocab_tag string, n_codes long")


class CodeSet:
    """A code set, held as a DataFrame ``(codetype, code)``.

    Built from literal pairs, it also keeps them in Python so that matching can
    become an ``IN`` list that Parquet pushes down to row-group statistics.
    Loaded from files, it is matched by a semi-join, which Spark broadcasts or
    shuffles by the measured size of the set.
    """

    def __init__(self, df: DataFrame | None, pairs: list[tuple[str, str]] | None = None, name: str | None = None,
                 spark: SparkSession | None = None):
        if df is not None:
            missing = {"codetype", "code"} - set(df.columns)
            if missing:
                raise ValueError(f"a code set needs columns codetype and code; missing {sorted(missing)}")
            df = df.select(F.col("codetype").cast("string"), F.col("code").cast("string"))
        self._df = df
        self._spark = spark
        self.pairs = pairs
        self.name = name
        self._types: list[str] | None = None

    @property
    def df(self) -> DataFrame:
        """The code set as a joinable table; built from the literal pairs on first use."""
        if self._df is None:
            self._df = self._spark.createDataFrame(self.pairs, CODESET_SCHEMA)
        return self._df

    @classmethod
    def from_pairs(cls, spark: SparkSession, pairs: Iterable[tuple[str, str]], name: str | None = None) -> "CodeSet":
        rows = [(str(t), str(c)) for t, c in pairs]
        if not rows:
            raise ValueError("a code set must not be empty")
        return cls(None, rows, name, spark)

    def code_types(self) -> list[str]:
        if self._types is None:
            if self.pairs is not None:
                self._types = sorted({t for t, _ in self.pairs})
            else:
                self._types = sorted(r.codetype for r in self.df.select("codetype").distinct().collect())
            if not self._types:
                raise ValueError("a code set must not be empty")
        return self._types

    def domains(self) -> dict[str, str]:
        """Map each code type to its domain; unknown types raise."""
        types = self.code_types()
        unknown = [t for t in types if domain_of(t) is None]
        if unknown:
            raise UnknownCodeTypeError(f"code types with no known domain: {', '.join(unknown)}")
        return {t: domain_of(t) for t in types}

    def domain(self) -> str:
        """The single domain this code set routes to; a set spanning domains is an error."""
        found = sorted(set(self.domains().values()))
        if len(found) != 1:
            raise ValueError(f"code set spans several domains ({', '.join(found)}); define one criterion per "
                             "domain and combine the cohorts")
        return found[0]

    def restrict(self, types: Iterable[str]) -> "CodeSet":
        keep = set(types)
        if self.pairs is not None:
            return CodeSet(None, [p for p in self.pairs if p[0] in keep], self.name, self._spark)
        return CodeSet(self.df.where(F.col("codetype").isin(sorted(keep))), None, self.name)

    def vocabulary_wildcards(self) -> list[str] | None:
        """Vocabulary tags when every code is ``*``; ``None`` for an ordinary code set."""
        if self.pairs is not None:
            if not all(c == "*" for _, c in self.pairs):
                return None
        elif self.df.where(F.col("code") != "*").limit(1).count() > 0:
            return None
        return sorted({vocab_tag_of(t) for t in self.code_types()})

    def codes(self) -> list[str] | None:
        """Distinct code values when the set was built from literal pairs."""
        if self.pairs is None:
            return None
        return sorted({c for _, c in self.pairs})


def join_codeset(events: DataFrame, code_column: str, codeset: CodeSet) -> DataFrame:
    """Keep events whose code equals a code of the set exactly (vocabulary is not compared)."""
    literal = codeset.codes()
    if literal is not None:
        return events.where(F.col(code_column).isin(literal))
    return events.join(codeset.df.select(F.col("code").alias(code_column)), code_column, "left_semi")


def join_concept_set(events: DataFrame, concept_column: str, concept_ids: Iterable[int] | DataFrame) -> DataFrame:
    """Keep events whose concept id is in a concept set (a list of ids or a ``concept_id`` table)."""
    if isinstance(concept_ids, DataFrame):
        ids = concept_ids.select(F.col("concept_id").cast("long").alias(concept_column)).distinct()
        return events.join(ids, concept_column, "left_semi")
    ids = sorted({int(i) for i in concept_ids})
    if not ids:
        raise ValueError("a concept set must not be empty")
    return events.where(F.col(concept_column).isin(ids))
