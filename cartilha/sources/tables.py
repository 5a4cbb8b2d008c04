"""Input table definitions and schemas. Each table is stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartilha.operators.layout import coerce_types
from cartilha.sources.parquet import read_table
from cartilha.storage import Location, join_path


@dataclass(frozen=True)
class Table:
    """A named table with a flat DDL schema, written as ``column type, column type``.

    ``lake_name`` is the table's name in the bronze layer of a medallion run. With ``decimal_comma``, numbers stored
    as strings may use a decimal comma, as in ``743,5``. In an ``ordered`` table, earlier rows take precedence.
    """

    name: str
    schema: str
    lake_name: str | None = None
    decimal_comma: bool = False
    ordered: bool = False

    @property
    def types(self) -> dict[str, str]:
        """Column types by name, in schema order."""
        return dict(field.split() for field in self.schema.split(","))

    def path(self, data_dir: str) -> str:
        """Return the table's default path under ``data_dir``."""
        return join_path(data_dir, f"{self.name}.parquet")

    def locate(self, spark: SparkSession, data_dir: str) -> str:
        """Return the default path, or the ``lake_name`` path if only that one exists."""
        if self.lake_name and not Location(spark, self.path(data_dir)).exists():
            if (
                lake_location := Location(spark, join_path(data_dir, self.lake_name))
            ).exists():
                return lake_location.path
        return self.path(data_dir)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table and conform it to this schema, whichever job wrote it. Missing columns are filled with nulls.

        An ordered table ingested from raw files has no ``src_order``, and keeps each row's file and line instead.
        """
        stored_df = self.read_as_stored(spark, data_dir)
        if stored_df.columns == list(self.types):
            return stored_df
        missing_columns = {
            name: data_type
            for name, data_type in self.types.items()
            if name not in (*stored_df.columns, "src_order")
        }
        filled_df = stored_df.withColumns(
            {
                name: lit(None).cast(data_type)
                for name, data_type in missing_columns.items()
            }
        )
        output_columns = [*self.types, *(("caminho", "linha") if self.ordered else ())]
        return filled_df.select(
            *[name for name in output_columns if name in filled_df.columns]
        )

    def read_as_stored(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read all stored columns, lower-casing their names and casting known columns to their declared types.

        Columns that already have the declared type are not cast, which preserves predicate pushdown.
        """
        stored_df = read_table(spark, self.locate(spark, data_dir))
        if dict(stored_df.dtypes) == self.types:
            return stored_df
        return coerce_types(
            stored_df.toDF(*[name.lower() for name in stored_df.columns]),
            self.types,
            self.decimal_comma,
        )


STUDENTS = Table(
    "ts_aluno",
    "id_aluno bigint, ano int, co_municipio bigint, id_escola bigint, tp_dependencia int, tp_localizacao int, "
    "in_presenca_lp int, vl_proficiencia_lp double, nu_carga int, bronze_ts string",
    lake_name="alunos",
    decimal_comma=True,
)
MUNICIPALITIES = Table(
    "ts_municipio",
    "src_order bigint, co_municipio bigint, no_municipio string, sg_uf string, vl_media_lp double, "
    "pc_aluno_alfabetizado double",
    lake_name="municipios",
    ordered=True,
)
STATES = Table(
    "ts_estado",
    "sg_uf string, no_uf string, no_regiao string, vl_media_lp double, pc_aluno_alfabetizado double",
    ordered=True,
)
MUNICIPAL_TARGETS = Table(
    "metas_municipios",
    "id_municipio bigint, ano int, meta double, nome_municipio string, sigla_uf string",
)
STATE_TARGETS = Table("metas_ufs", "sigla_uf string, ano int, meta double")
EVENTS = Table(
    "avaliacao_eventos",
    "id_entrega bigint, id_evento bigint, ts_chegada timestamp_ntz, ts_evento timestamp_ntz, id_aluno bigint, "
    "ano int, co_municipio bigint, id_escola bigint, in_presenca_lp int, vl_proficiencia_lp double",
)
TEXT_STUDENTS = Table(
    "aluno_texto",
    "src_order bigint, id_aluno string, ano string, co_municipio string, no_municipio string, sg_uf string, "
    "in_presenca_lp string, vl_proficiencia_lp string",
)
RAW_ARCHIVE = Table(
    "arquivos_brutos",
    "caminho string, fonte string, ts_chegada timestamp_ntz, conteudo binary",
)
GOLD_EDITIONS = Table(
    "indicador_historico",
    "id_municipio bigint, nome_municipio string, sigla_uf string, qtd_alunos_avaliados bigint, "
    "proficiencia_media double, status_alfabetizacao string, ano int",
)
EXTERNAL_INDICATORS = Table(
    "indicador_externo",
    "src_order bigint, municipio string, proficiencia_media string, qtd_alunos_avaliados string",
)

TABLES = (
    STUDENTS,
    MUNICIPALITIES,
    STATES,
    MUNICIPAL_TARGETS,
    STATE_TARGETS,
    EVENTS,
    TEXT_STUDENTS,
    RAW_ARCHIVE,
    GOLD_EDITIONS,
    EXTERNAL_INDICATORS,
)
