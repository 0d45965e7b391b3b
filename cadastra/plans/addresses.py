"""Finding the sales at the address of a social housing programme, although the registers write addresses differently.

An address is a set of words.  Two similar sets share one of their rarest
words, so only addresses that do are compared: a set of up to four words is
looked up by its rarest word alone, and a street type or a common house number
brings nothing together.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.operators.cleaning import normalize_nulls, quoted
from cadastra.operators.pinning import pin
from cadastra.plans import sqltext as q
from cadastra.plans import transactions as T
from cadastra.sources.bronze import HOUSING, MUTATIONS, read_table

#: Abbreviations of street types.
STREET_TYPES = {"av": "avenue", "bd": "boulevard", "imp": "impasse", "pass": "passage"}

#: Addresses match from this share of common words on, in percent.
SIMILAR = 80

WORD = r"[\p{L}\p{Nd}]+"

#: Latin letters with an accent in one character, and the same letters without.
_ACCENTED = [c for c in map(chr, range(0xC0, 0x250)) if len(unicodedata.normalize("NFD", c)) > 1]
_PLAIN = [unicodedata.normalize("NFD", c)[0] for c in _ACCENTED]


def address_words(text: Column) -> Column:
    """The distinct words of an address, sorted, in lower case, without accents or abbreviated street types."""
    plain = F.lower(F.regexp_replace(F.translate(text, "".join(_ACCENTED), "".join(_PLAIN)), r"\p{M}", ""))
    spelled = lambda word: F.coalesce(F.element_at(F.create_map(*[F.lit(x) for pair in STREET_TYPES.items() for x in pair]), word), word)
    return F.array_sort(F.array_distinct(F.transform(F.regexp_extract_all(plain, F.lit(WORD), F.lit(0)), spelled)))


def programme_addresses(housing: DataFrame) -> DataFrame:
    """identifiant_livraison, code_postal and words of every address of every programme."""
    rows = normalize_nulls(housing.select("identifiant_livraison", "code_postal", "adresse_programme"))
    each = rows.where("code_postal IS NOT NULL").select("identifiant_livraison", "code_postal", F.explode(F.split("adresse_programme", r"[;/\r\n]")).alias("address"))
    return each.select("identifiant_livraison", "code_postal", address_words(F.col("address")).alias("words")).distinct()


def sale_addresses(bronze: DataFrame) -> DataFrame:
    """id_mutation, code_postal and words of the address of every Paris sale."""
    parts = ["adresse_numero", "adresse_suffixe", "adresse_nom_voie"]
    sold = bronze.where((quoted("code_departement") == T.PARIS) & (quoted("nature_mutation") == T.SALE))
    rows = normalize_nulls(sold.select("id_mutation", "code_postal", *parts), ["code_postal", *parts]).where("code_postal IS NOT NULL")
    return rows.select("id_mutation", "code_postal", address_words(F.concat_ws(" ", *parts)).alias("words")).distinct()


def similar_addresses(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of distinct addresses (code_postal, words) that match: code_postal, words, other_words, similarity."""
    counts = left.union(right).select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))

    def looked_up(addresses: DataFrame) -> DataFrame:
        """Each address once for every one of its rarest words that a similar address may share."""
        words = addresses.select("code_postal", "words", F.explode("words").alias("of")).join(counts, F.col("of") == F.col("word"))
        rarest = words.groupBy("code_postal", "words").agg(F.sort_array(F.collect_list(F.struct("n", "word"))).alias("ranked"))
        size = F.size("words")
        kept = (size - F.ceil(size * SIMILAR / 100) + 1).cast("int")
        return rarest.select("code_postal", "words", F.explode(F.slice(F.col("ranked")["word"], F.lit(1), kept)).alias("shared"))

    others = looked_up(right).select(F.col("code_postal").alias("other_postal"), F.col("words").alias("other_words"), F.col("shared").alias("other_shared"))
    pairs = looked_up(left).join(others, (F.col("code_postal") == F.col("other_postal")) & (F.col("shared") == F.col("other_shared")))
    common = F.array_intersect("words", "other_words")
    either = F.size("words") + F.size("other_words") - F.size(common)
    numbered = F.exists(common, lambda word: word.rlike(r"\p{Nd}"))
    return (pairs.where(numbered & (100 * F.size(common) >= SIMILAR * either))
            .select("code_postal", "words", "other_words", (F.size(common) / either).alias("similarity")).distinct())


def match_programmes_to_sales(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Programmes and Paris sales with a common address, and how similar the two spellings are."""
    programmes = pin(programme_addresses(read_table(spark, bronze_dir, HOUSING)))
    sales = pin(sale_addresses(read_table(spark, bronze_dir, MUTATIONS)))
    pairs = similar_addresses(programmes.select("code_postal", "words").distinct(), sales.select("code_postal", "words").distinct())
    sold = sales.select("id_mutation", F.col("code_postal").alias("sale_postal"), F.col("words").alias("other_words"))
    found = programmes.join(pairs, ["code_postal", "words"]).join(sold, (F.col("code_postal") == F.col("sale_postal")) & (pairs["other_words"] == sold["other_words"]))
    return found.groupBy("identifiant_livraison", "id_mutation").agg(F.max("similarity").alias("similarity"))


# ---------------------------------------------------------------- the result in plain SQL

def _words_sql(text: str) -> str:
    cases = " ".join(f"WHEN '{short}' THEN '{long}'" for short, long in STREET_TYPES.items())
    return f"list_distinct(list_transform(regexp_extract_all(lower(strip_accents({text})), '{WORD}'), lambda w: CASE w {cases} ELSE w END))"


MATCH_PROGRAMMES_TO_SALES_SQL = f"""WITH programmes AS (
  SELECT DISTINCT identifiant_livraison, code_postal, {_words_sql('address')} AS a
  FROM (SELECT identifiant_livraison, {q.tok('code_postal')} AS code_postal,
               unnest(regexp_split_to_array({q.tok('adresse_programme')}, '[;/\\r\\n]')) AS address FROM logements_finances) p),
sales AS (
  SELECT DISTINCT id_mutation, {q.tok('code_postal')} AS code_postal,
         {_words_sql(f"concat_ws(' ', {q.tok('adresse_numero')}, {q.tok('adresse_suffixe')}, {q.tok('adresse_nom_voie')})")} AS b
  FROM mutations WHERE code_departement = '75' AND nature_mutation = 'Vente')
SELECT identifiant_livraison, id_mutation, max(len(list_intersect(a, b)) / len(list_distinct(a || b))) AS similarity
FROM programmes JOIN sales USING (code_postal)
WHERE len(list_filter(list_intersect(a, b), lambda w: regexp_matches(w, '\\p{{Nd}}'))) > 0
  AND 100 * len(list_intersect(a, b)) >= {SIMILAR} * len(list_distinct(a || b))
GROUP BY ALL"""
