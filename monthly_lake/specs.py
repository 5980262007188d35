"""Declarative specs of the three dataset families of a monthly archive.

A spec names the member-file suffix, the raw CSV header in file order, the raw -> snake_case column mapping,
the columns reduced to digits, the money columns parsed from decimal-comma text, and where the year and month
come from. One loader runs all three (``monthly_lake.plans.loads``).
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class DatasetSpec:
    family: str
    table: str
    suffix: str
    mapping: tuple[tuple[str, str], ...]
    digit_columns: tuple[str, ...] = ()
    money_columns: tuple[str, ...] = ()
    period_from_file: bool = False

    @property
    def raw_header(self) -> list[str]:
        return [raw for raw, _ in self.mapping]

    @property
    def columns(self) -> list[str]:
        return [name for _, name in self.mapping]

    @property
    def rename(self) -> dict[str, str]:
        return dict(self.mapping)

    @property
    def key_header(self) -> str:
        """The raw name of the column without which no row is kept."""
        return next(raw for raw, name in self.mapping if name == "cpf")

    @property
    def glob(self) -> str:
        return f"*_{self.suffix}"

    @property
    def table_columns(self) -> list[str]:
        """Columns of the curated table, in the order the loader produces them."""
        cols = self.columns + ["nome_arquivo"]
        if self.period_from_file:
            cols += ["ano", "mes"]
        return cols


# Register file header (raw name -> table column), in file order.
REGISTER_MAPPING = (
    ("Id_SERVIDOR_PORTAL", "id_servidor_portal"),
    ("NOME", "nome"),
    ("CPF", "cpf"),
    ("MATRICULA", "matricula"),
    ("COD_TIPO_APOSENTADORIA", "codigo_tipo_aposentadoria"),
    ("TIPO_APOSENTADORIA", "tipo_aposentadoria"),
    ("DATA_APOSENTADORIA", "data_aposentadoria"),
    ("DESCRICAO_CARGO", "descricao_cargo"),
    ("COD_UORG_LOTACAO", "codigo_uorg_lotacao"),
    ("UORG_LOTACAO", "uorg_lotacao"),
    ("COD_ORG_LOTACAO", "codigo_org_lotacao"),
    ("ORG_LOTACAO", "org_lotacao"),
    ("COD_ORGSUP_LOTACAO", "codigo_orgsup_lotacao"),
    ("ORGSUP_LOTACAO", "orgsup_lotacao"),
    ("COD_TIPO_VINCULO", "codigo_tipo_vinculo"),
    ("TIPO_VINCULO", "tipo_vinculo"),
    ("SITUACAO_VINCULO", "situacao_vinculo"),
    ("REGIME_JURIDICO", "regime_juridico"),
    ("JORNADA_DE_TRABALHO", "jornada_de_trabalho"),
    ("DATA_INGRESSO_CARGOFUNCAO", "data_ingresso_cargofuncao"),
    ("DATA_NOMEACAO_CARGOFUNCAO", "data_nomeacao_cargofuncao"),
    ("DATA_INGRESSO_ORGAO", "data_ingresso_orgao"),
    ("DOCUMENTO_INGRESSO_SERVICOPUBLICO", "documento_ingresso_servico_publico"),
    ("DATA_DIPLOMA_INGRESSO_SERVICOPUBLICO", "data_diploma_ingresso_servico_publico"),
    ("DIPLOMA_INGRESSO_CARGOFUNCAO", "diploma_ingresso_cargofuncao"),
    ("DIPLOMA_INGRESSO_ORGAO", "diploma_ingresso_orgao"),
    ("DIPLOMA_INGRESSO_SERVICOPUBLICO", "diploma_ingresso_servico_publico"),
)

# Remarks file header (raw name -> table column), in file order.
REMARKS_MAPPING = (
    ("ANO", "ano"),
    ("MES", "mes"),
    ("Id_SERVIDOR_PORTAL", "id_servidor_portal"),
    ("NOME", "nome"),
    ("CPF", "cpf"),
    ("OBSERVACAO", "observacao"),
)

# Payroll file header (raw name -> table column), in file order. The two "DESLIGAMENTO VOLUNTÁRIO" headers
# hold the invisible control character U+0096 between two spaces, as the published files do.
PAYROLL_MAPPING = (
    ("ANO", "ano"),
    ("MES", "mes"),
    ("Id_SERVIDOR_PORTAL", "id_servidor_portal"),
    ("CPF", "cpf"),
    ("NOME", "nome"),
    ("REMUNERAÇÃO BÁSICA BRUTA (R$)", "remuneracao_basica_bruta_brl"),
    ("REMUNERAÇÃO BÁSICA BRUTA (U$)", "remuneracao_basica_bruta_usd"),
    ("ABATE-TETO (R$)", "abate_teto_brl"),
    ("ABATE-TETO (U$)", "abate_teto_usd"),
    ("GRATIFICAÇÃO NATALINA (R$)", "gratificacao_natalina_brl"),
    ("GRATIFICAÇÃO NATALINA (U$)", "gratificacao_natalina_usd"),
    ("ABATE-TETO DA GRATIFICAÇÃO NATALINA (R$)", "abate_teto_gratificacao_natalina_brl"),
    ("ABATE-TETO DA GRATIFICAÇÃO NATALINA (U$)", "abate_teto_gratificacao_natalina_usd"),
    ("FÉRIAS (R$)", "ferias_brl"),
    ("FÉRIAS (U$)", "ferias_usd"),
    ("OUTRAS REMUNERAÇÕES EVENTUAIS (R$)", "outras_remuneracoes_eventuais_brl"),
    ("OUTRAS REMUNERAÇÕES EVENTUAIS (U$)", "outras_remuneracoes_eventuais_usd"),
    ("IRRF (R$)", "irrf_brl"),
    ("IRRF (U$)", "irrf_usd"),
    ("PSS/RPGS (R$)", "pss_rpgs_brl"),
    ("PSS/RPGS (U$)", "pss_rpgs_usd"),
    ("DEMAIS DEDUÇÕES (R$)", "demais_deducoes_brl"),
    ("DEMAIS DEDUÇÕES (U$)", "demais_deducoes_usd"),
    ("PENSÃO MILITAR (R$)", "pensao_militar_brl"),
    ("PENSÃO MILITAR (U$)", "pensao_militar_usd"),
    ("FUNDO DE SAÚDE (R$)", "fundo_saude_brl"),
    ("FUNDO DE SAÚDE (U$)", "fundo_saude_usd"),
    ("TAXA DE OCUPAÇÃO IMÓVEL FUNCIONAL (R$)", "taxa_ocupacao_imovel_funcional_brl"),
    ("TAXA DE OCUPAÇÃO IMÓVEL FUNCIONAL (U$)", "taxa_ocupacao_imovel_funcional_usd"),
    ("REMUNERAÇÃO APÓS DEDUÇÕES OBRIGATÓRIAS (R$)", "remuneracao_apos_deducoes_obrigatorias_brl"),
    ("REMUNERAÇÃO APÓS DEDUÇÕES OBRIGATÓRIAS (U$)", "remuneracao_apos_deducoes_obrigatorias_usd"),
    ("VERBAS INDENIZATÓRIAS REGISTRADAS EM SISTEMAS DE PESSOAL - CIVIL (R$)(*)", "verbas_indenizatorias_pessoal_civil_brl"),
    ("VERBAS INDENIZATÓRIAS REGISTRADAS EM SISTEMAS DE PESSOAL - CIVIL (U$)(*)", "verbas_indenizatorias_pessoal_civil_usd"),
    ("VERBAS INDENIZATÓRIAS REGISTRADAS EM SISTEMAS DE PESSOAL - MILITAR (R$)(*)", "verbas_indenizatorias_pessoal_militar_brl"),
    ("VERBAS INDENIZATÓRIAS REGISTRADAS EM SISTEMAS DE PESSOAL - MILITAR (U$)(*)", "verbas_indenizatorias_pessoal_militar_usd"),
    ("VERBAS INDENIZATÓRIAS PROGRAMA DESLIGAMENTO VOLUNTÁRIO \x96 MP 792/2017 (R$)", "verbas_indenizatorias_desligamento_voluntario_brl"),
    ("VERBAS INDENIZATÓRIAS PROGRAMA DESLIGAMENTO VOLUNTÁRIO \x96 MP 792/2017 (U$)", "verbas_indenizatorias_desligamento_voluntario_usd"),
    ("TOTAL DE VERBAS INDENIZATÓRIAS (R$)(*)", "total_verbas_indenizatorias_brl"),
    ("TOTAL DE VERBAS INDENIZATÓRIAS (U$)(*)", "total_verbas_indenizatorias_usd"),
)

# The 17 payroll measures, in file order; each has a reais (_brl) and a dollar (_usd) column.
MEASURES = (
    "remuneracao_basica_bruta",
    "abate_teto",
    "gratificacao_natalina",
    "abate_teto_gratificacao_natalina",
    "ferias",
    "outras_remuneracoes_eventuais",
    "irrf",
    "pss_rpgs",
    "demais_deducoes",
    "pensao_militar",
    "fundo_saude",
    "taxa_ocupacao_imovel_funcional",
    "remuneracao_apos_deducoes_obrigatorias",
    "verbas_indenizatorias_pessoal_civil",
    "verbas_indenizatorias_pessoal_militar",
    "verbas_indenizatorias_desligamento_voluntario",
    "total_verbas_indenizatorias",
)
CURRENCIES = ("brl", "usd")
MONEY_COLUMNS = tuple(f"{m}_{c}" for m in MEASURES for c in CURRENCIES)

REGISTER = DatasetSpec(
    family="register",
    table="cadastros",
    suffix="Cadastro.csv",
    mapping=REGISTER_MAPPING,
    digit_columns=("cpf", "matricula"),
    period_from_file=True,
)

REMARKS = DatasetSpec(
    family="remarks",
    table="observacoes",
    suffix="Observacoes.csv",
    mapping=REMARKS_MAPPING,
    digit_columns=("cpf",),
)

PAYROLL = DatasetSpec(
    family="payroll",
    table="remuneracoes",
    suffix="Remuneracao.csv",
    mapping=PAYROLL_MAPPING,
    digit_columns=("cpf",),
    money_columns=MONEY_COLUMNS,
)

SPECS = (REGISTER, REMARKS, PAYROLL)
SPEC_BY_FAMILY = {s.family: s for s in SPECS}
SPEC_BY_TABLE = {s.table: s for s in SPECS}

# Line-store table holding each family's published rows.
LINE_TABLE = {"register": "register_lines", "remarks": "remark_lines", "payroll": "payroll_lines"}
