"""Table specs for Brazil's public company registry (CNPJ)."""

from registry_lake.functions.cleaning import decode_codes, digits_only, to_number
from registry_lake.functions.cnpj import format_cnpj
from registry_lake.operators.standardize import by_name, derive
from registry_lake.spec import TableSpec

COMPANY = "cnpj_basico"
CNPJ_PARTS = (COMPANY, "cnpj_ordem", "cnpj_dv")
CNPJ = "cnpj_completo"
HEAD_OFFICE_FLAG = "identificador_matriz_filial"
STATUS = "situacao_cadastral"
MUNICIPALITY = "idmunicipio"

# Registration status codes mapped to their names.
STATUS_NAMES = {
    "01": "NULA",
    "02": "ATIVA",
    "03": "SUSPENSA",
    "04": "INAPTA",
    "05": "ATIVA NAO REGULAR",
    "08": "BAIXADA",
}
UNKNOWN_STATUS = "DESCONHECIDO"
ACTIVE = "ATIVA"
SUSPENDED = "SUSPENSA"
UNFIT = "INAPTA"
CLOSED = "BAIXADA"

# Head-office flag values after cleaning: code 1 is a head office, anything else a branch.
HEAD_OFFICE, BRANCH = "SIM", "NAO"

# Columns of the published establishment files, in file order.
ESTABLISHMENT_COLUMNS = (
    "cnpj_basico",
    "cnpj_ordem",
    "cnpj_dv",
    "identificador_matriz_filial",
    "nome_fantasia",
    "situacao_cadastral",
    "data_situacao_cadastral",
    "motivo_situacao_cadastral",
    "nome_cidade_exterior",
    "codigo_pais",
    "data_inicio_atividade",
    "cnae_fiscal_principal",
    "cnae_fiscal_secundaria",
    "tipo_logradouro",
    "logradouro",
    "numero",
    "complemento",
    "bairro",
    "cep",
    "uf",
    "idmunicipio",
    "ddd_1",
    "telefone_1",
    "ddd_2",
    "telefone_2",
    "ddd_fax",
    "fax",
    "email",
    "situacao_especial",
    "data_situacao_especial",
)

# Identifier columns stripped of non-digit characters during cleaning. Excludes area codes.
DIGIT_COLUMNS = (*CNPJ_PARTS, "cep", "telefone_1", "telefone_2", "fax")

ESTABLISHMENTS = TableSpec(
    name="establishments",
    file_prefix="Estabelecimentos",
    columns=ESTABLISHMENT_COLUMNS,
    key=(*CNPJ_PARTS, HEAD_OFFICE_FLAG),
    rules=(
        by_name(DIGIT_COLUMNS, digits_only),
        derive(CNPJ, format_cnpj, *CNPJ_PARTS),
        by_name(
            [STATUS], lambda code: decode_codes(code, STATUS_NAMES, UNKNOWN_STATUS)
        ),
        by_name(
            [HEAD_OFFICE_FLAG],
            lambda code: decode_codes(code, {"1": HEAD_OFFICE}, BRANCH),
        ),
    ),
    normalized=(*DIGIT_COLUMNS, CNPJ, STATUS, HEAD_OFFICE_FLAG),
)

MUNICIPALITIES = TableSpec(
    name="municipalities",
    file_prefix="Municipios",
    columns=(MUNICIPALITY, "txtmunicipio"),
    key=(MUNICIPALITY,),
    rules=(by_name([MUNICIPALITY], to_number),),
)

TAX_REGIMES = TableSpec(
    name="tax_regimes",
    file_prefix="Regimes",
    columns=(COMPANY, "opcao", "data_opcao", "data_exclusao"),
    key=(COMPANY,),
)

REGISTRY = (ESTABLISHMENTS, MUNICIPALITIES)
"""Tables that the monthly job loads by default."""
