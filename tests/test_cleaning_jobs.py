"""End-to-end cleaning of raw landed CSV files, with the row counts of every stage.

The inputs are small invented register extracts; each row pins one rule.
"""

from __future__ import annotations

import gzip
import math

import pytest
from pyspark.errors import PySparkException

from cadastra.plans import audit, housing, transactions
from cadastra.sources.bronze import read_csv_text
from tests.support import assert_same_bag

TRANSACTIONS_CSV = """id_mutation,date_mutation,nature_mutation,valeur_fonciere,code_commune,code_departement,nombre_lots,type_local,surface_reelle_bati,nombre_pieces_principales
d01,2021-03-04,Vente,500000,75101,75,1,Appartement,50,2
d02,2021-03-04,Vente,500000,75101,75,1,Appartement,50,2
d03,2021-03-04,Vente,500000.0,75101,75,1,Appartement,50,2
d04,2021-06-10,Vente,500000,75101,75,1,Appartement,50,2
d05,2022-01-15,Vente,900000,75120,75,1.0,Maison,120,5
d06,2022-01-15,Vente,300000,92012,92,1,Appartement,40,2
d07,2022-01-15,Vente,150000,01053,01,1,Maison,90,4
d08,2022-02-01,Vente en l'état futur d'achèvement,400000,75113,75,1,Appartement,40,2
d09,2022-02-01,Vente,400000,75113,75,2,Appartement,40,2
d10,2022-02-01,Vente,400000,75113,75,,Appartement,40,2
d11,2022-03-01,Vente,NaN,75105,75,1,Appartement,30,1
d12,2022-03-01,Vente,25000,75105,75,1,Dépendance,,0
d13,2022-03-01,Vente,250000,75105,75,1,Appartement,n.c.,1
d14,2022-02-30,Vente,240000,75111,75,1,Appartement,30,1
d15,2023-05-05,Vente,100000,75108,75,1,Appartement,0,1
d16,2023-05-05,Vente,0,75108,75,1,Appartement,0,1
d17,2023-07-07,Vente,1,75056,75,1,N/A,100,
d18,2023-08-08,Vente,600000,2A004,2A,1,Maison,100,4
"""

TRANSACTIONS_SILVER = [
    (1, 2021, 10000.0, "Appartement", 2),
    (1, 2021, 10000.0, "Appartement", 2),
    (20, 2022, 7500.0, "Maison", 5),
    (11, None, 8000.0, "Appartement", 1),
    (8, 2023, math.inf, "Appartement", 1),
    (8, 2023, None, "Appartement", 1),
    (56, 2023, 0.01, None, None),
]

HOUSING_CSV = "\n".join([
    "id_programme;Adresse;Arrondissement;Nombre total de logements financés",
    "h01;1 rue A;18;6",
    "h01;1 rue A;18;6",
    "h02;2 rue B;18;6",
    'h03;"3 rue C; bât. ""Nord""";1;24',
    'h04;"4 rue D\nescalier 2";20;-8',
    "h05;5 rue E;0;10",
    "h06;6 rue F;21;10",
    "h07;7 rue G;75012;10",
    "h08;8 rue H;;10",
    "h09;9 rue I;12e;10",
    "h10;10 rue J;12d;10",
    "h11;11 rue K;7;",
    "h12;12 rue L;5.0;3",
]) + "\n"

HOUSING_SILVER = [(18, 6), (18, 6), (1, 24), (20, -8), (7, None), (5, 3)]
EXPORT_DISTRICT, EXPORT_DWELLINGS = "Arrondissement", "Nombre total de logements financés"


def landed_transactions(tmp_path, text=TRANSACTIONS_CSV):
    path = tmp_path / "valeurs_foncieres.csv.gz"
    path.write_bytes(gzip.compress(text.encode("utf-8")))
    return str(path)


def landed_housing(tmp_path, text=HOUSING_CSV, bom=False):
    path = tmp_path / "logements_sociaux.csv"
    path.write_bytes(("\ufeff" if bom else "").encode("utf-8") + text.encode("utf-8"))
    return str(path)


def test_transactions_from_gzip_csv(spark, tmp_path):
    bronze = read_csv_text(spark, landed_transactions(tmp_path), columns=transactions.TRANSACTION_COLUMNS)
    assert_same_bag(transactions.clean_transaction_rows(bronze), TRANSACTIONS_SILVER)
    counts = audit.transaction_counts(bronze).first()
    assert (counts.loaded, counts.loaded - counts.distinct, counts.in_scope, counts.final) == (18, 2, 10, 7)


def test_codes_keep_leading_zeros_and_letters(spark, tmp_path):
    bronze = read_csv_text(spark, landed_transactions(tmp_path), columns=transactions.TRANSACTION_COLUMNS)
    codes = {r.code_departement for r in bronze.select("code_departement").collect()}
    assert {"01", "2A", "75", "92"} == codes


def test_missing_column_fails_the_load(spark, tmp_path):
    text = TRANSACTIONS_CSV.replace(",nombre_pieces_principales", ",pieces", 1)
    with pytest.raises(PySparkException):
        read_csv_text(spark, landed_transactions(tmp_path, text), columns=transactions.TRANSACTION_COLUMNS)


def test_unreadable_district_of_a_kept_row_fails(spark, tmp_path):
    text = TRANSACTIONS_CSV.replace("d05,2022-01-15,Vente,900000,75120", "d05,2022-01-15,Vente,900000,751XX")
    bronze = read_csv_text(spark, landed_transactions(tmp_path, text), columns=transactions.TRANSACTION_COLUMNS)
    with pytest.raises(PySparkException):
        transactions.clean_transaction_rows(bronze).collect()


def test_unreadable_code_outside_scope_is_harmless(spark, tmp_path):
    text = TRANSACTIONS_CSV.replace("d06,2022-01-15,Vente,300000,92012", "d06,2022-01-15,Vente,300000,")
    bronze = read_csv_text(spark, landed_transactions(tmp_path, text), columns=transactions.TRANSACTION_COLUMNS)
    assert_same_bag(transactions.clean_transaction_rows(bronze), TRANSACTIONS_SILVER)


def test_no_paris_row_gives_empty_silver(spark, tmp_path):
    text = "\n".join(line for line in TRANSACTIONS_CSV.splitlines() if ",75," not in line) + "\n"
    bronze = read_csv_text(spark, landed_transactions(tmp_path, text), columns=transactions.TRANSACTION_COLUMNS)
    assert transactions.clean_transaction_rows(bronze).collect() == []


@pytest.mark.parametrize("bom", [False, True])
def test_housing_from_semicolon_csv(spark, tmp_path, bom):
    bronze = read_csv_text(spark, landed_housing(tmp_path, bom=bom), sep=";")
    assert bronze.columns[0] == "id_programme"
    assert bronze.count() == 13
    rows = housing.clean_housing_rows(bronze, EXPORT_DISTRICT, EXPORT_DWELLINGS)
    assert_same_bag(rows, HOUSING_SILVER)
    counts = audit.housing_counts(bronze, EXPORT_DISTRICT, EXPORT_DWELLINGS).first()
    assert (counts.loaded, counts.loaded - counts.distinct, counts.final) == (13, 1, 6)


def test_housing_quoted_fields_survive(spark, tmp_path):
    bronze = read_csv_text(spark, landed_housing(tmp_path), sep=";")
    addresses = {r.Adresse for r in bronze.select("Adresse").collect()}
    assert '3 rue C; bât. "Nord"' in addresses and "4 rue D\nescalier 2" in addresses


def test_fractional_district_is_dropped(spark, tmp_path):
    text = HOUSING_CSV.replace("h12;12 rue L;5.0;3", "h12;12 rue L;1.5;3")
    bronze = read_csv_text(spark, landed_housing(tmp_path, text), sep=";")
    assert_same_bag(housing.clean_housing_rows(bronze, EXPORT_DISTRICT, EXPORT_DWELLINGS), HOUSING_SILVER[:-1])


def test_appending_a_copy_changes_only_the_audit(spark, tmp_path):
    bronze = read_csv_text(spark, landed_transactions(tmp_path), columns=transactions.TRANSACTION_COLUMNS)
    doubled = bronze.unionByName(bronze)
    assert_same_bag(transactions.clean_transaction_rows(doubled), TRANSACTIONS_SILVER)
    once, twice = audit.transaction_counts(bronze).first(), audit.transaction_counts(doubled).first()
    assert twice.loaded == 2 * once.loaded and twice.distinct == once.distinct
    assert (twice.in_scope, twice.final) == (once.in_scope, once.final)


def test_result_ignores_partitioning(spark, tmp_path):
    bronze = read_csv_text(spark, landed_transactions(tmp_path), columns=transactions.TRANSACTION_COLUMNS)
    assert_same_bag(transactions.clean_transaction_rows(bronze.repartition(7)), TRANSACTIONS_SILVER)


def test_refresh_from_landed_csv_files(spark, tmp_path):
    from cadastra.plans import silver
    from cadastra.sources.tables import read_latest
    tx, ho = landed_transactions(tmp_path), landed_housing(tmp_path, bom=True)
    root = str(tmp_path / "silver")

    def refresh(tx_path=tx, ho_path=ho):
        return {r.dataset: r for r in silver.refresh_silver_tables(
            spark, None, root,
            load_transactions=lambda: read_csv_text(spark, tx_path, columns=transactions.TRANSACTION_COLUMNS),
            load_housing=lambda: read_csv_text(spark, ho_path, sep=";"),
            housing_columns=(EXPORT_DISTRICT, EXPORT_DWELLINGS)).collect()}

    report = refresh()
    assert (report["transactions"].status, report["transactions"].n_rows) == ("ok", 7)
    assert (report["social_housing"].status, report["social_housing"].n_rows) == ("ok", 6)
    # A deliberately truncated gzip file, made up for the test.
    broken = tmp_path / "broken.csv.gz"
    broken.write_bytes(gzip.compress(TRANSACTIONS_CSV.encode("utf-8"))[:60])
    missing_column = tmp_path / "missing" / "export.csv"
    missing_column.parent.mkdir()
    missing_column.write_text(HOUSING_CSV.replace(";Arrondissement;", ";Quartier;"), encoding="utf-8")
    report = refresh(str(broken), str(missing_column))
    assert report["transactions"].status == "load_failed" and report["social_housing"].status == "load_failed"
    assert_same_bag(read_latest(spark, f"{root}/transactions", transactions.SILVER_SCHEMA), TRANSACTIONS_SILVER)
    assert_same_bag(read_latest(spark, f"{root}/social_housing", housing.SILVER_SCHEMA), HOUSING_SILVER)


def test_token_replacement_is_idempotent(spark, tmp_path):
    from cadastra.operators.cleaning import normalize_nulls
    bronze = read_csv_text(spark, landed_transactions(tmp_path), columns=transactions.TRANSACTION_COLUMNS)
    once = normalize_nulls(bronze)
    assert_same_bag(normalize_nulls(once), once.collect())


def test_stream_paths():
    from cadastra.sources.bronze import stream_glob
    assert stream_glob("/lake/bronze/mutations.parquet") == "/lake/bronze/mutations.parque[t]"
    assert stream_glob("/lake/bronze/landed") == "/lake/bronze/landed"
    assert stream_glob("/lake/bronze/*.parquet") == "/lake/bronze/*.parquet"


def test_deduplication_is_idempotent(spark, data_dir):
    """Collapsing the classes again, their text rebuilt from both key parts, finds no further copies."""
    from pyspark.sql import functions as F
    from cadastra.operators.cleaning import numeric_key_columns
    area = f"{data_dir}/odd"
    once = transactions.collapsed_transactions(transactions.null_normalized(
        spark.read.parquet(f"{area}/mutations.parquet")))
    rebuilt = once.select(*[F.col(c) for c in transactions.TRANSACTION_TEXT], *[
        F.coalesce(F.col(numeric_key_columns(c)[1]), F.col(numeric_key_columns(c)[0]).cast("string")).alias(c)
        for c in transactions.TRANSACTION_NUMERIC])
    twice = transactions.collapsed_transactions(rebuilt)
    assert twice.where("n_copies > 1").count() == 0
    assert twice.count() == once.count()


def test_housing_districts_lie_in_paris(spark, data_dir):
    rows = housing.clean_social_housing_rows_query(spark, f"{data_dir}/odd")
    assert rows.where("Arrondissement IS NULL OR Arrondissement < 1 OR Arrondissement > 20").count() == 0
    assert rows.count() > 0
