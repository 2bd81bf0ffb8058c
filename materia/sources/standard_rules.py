"""Default configuration that `materia prepare` writes when a data folder has none."""

from materia.operators.headers import HeaderRule
from materia.operators.integrity import TableRule


def _build_table_rule(
    name: str,
    source_area: str,
    columns: str,
    required: str,
    key: str = "",
    refers_to: str = "",
) -> TableRule:
    parent_table, *foreign_key_cols = refers_to.split() or [None]
    column_groups = (tuple(names.split()) for names in (columns, required, key))
    return TableRule(
        name, source_area, *column_groups, parent_table, tuple(foreign_key_cols)
    )


def _build_header_rule(target: str, aliases: str, fallbacks: str = "") -> HeaderRule:
    return HeaderRule(target, tuple(aliases.split()), tuple(fallbacks.split()))


# The thirteen star schema tables. `refers_to` lists the parent table, then the foreign key columns.
TABLE_RULES = (
    _build_table_rule(
        "ob_dim_application",
        "approved",
        "appl_no appl_type applicant_name appl_status first_approval_date last_update_date",
        required="appl_no appl_type applicant_name appl_status",
        key="appl_no",
    ),
    _build_table_rule(
        "ob_dim_product",
        "approved",
        "appl_no product_no trade_name active_ingredient strength dosage_form route "
        "reference_listed_drug_flag reference_standard_flag marketing_status te_code "
        "rxcui_ingredient rxcui_product last_update_date",
        required="appl_no product_no trade_name",
        key="appl_no product_no",
        refers_to="ob_dim_application appl_no",
    ),
    _build_table_rule(
        "ob_dim_tecode", "approved", "te_code te_description", required="te_code"
    ),
    _build_table_rule(
        "ob_dim_product_te",
        "approved",
        "appl_no product_no te_code",
        required="appl_no product_no te_code",
        refers_to="ob_dim_product appl_no product_no",
    ),
    _build_table_rule(
        "ob_fact_exclusivity",
        "approved",
        "appl_no product_no exclusivity_code exclusivity_end_date notes file_date",
        required="appl_no product_no exclusivity_code",
        refers_to="ob_dim_product appl_no product_no",
    ),
    _build_table_rule(
        "ob_fact_patent",
        "approved",
        "appl_no product_no patent_no patent_expiration drug_substance_flag drug_product_flag "
        "patent_use_code delist_requested pediatric_extension file_date",
        required="appl_no product_no patent_no",
        refers_to="ob_dim_product appl_no product_no",
    ),
    _build_table_rule(
        "pb_dim_application",
        "biologics",
        "bla_number applicant status original_licensure_date last_update_date",
        required="bla_number applicant status",
        key="bla_number",
        refers_to="pb_dim_product bla_number",
    ),
    _build_table_rule(
        "pb_dim_product",
        "biologics",
        "bla_number proper_name proprietary_name applicant dosage_form route strength "
        "reference_product_name is_reference_product_flag bla_approval_date",
        required="bla_number proper_name proprietary_name",
    ),
    _build_table_rule(
        "pb_dim_biosimilar",
        "biologics",
        "bla_number biosimilar_proprietary_name biosimilar_proper_name reference_product_name "
        "reference_bla_number interchangeability_flag licensure_date",
        required="bla_number reference_product_name",
        refers_to="pb_dim_product bla_number",
    ),
    _build_table_rule(
        "pb_fact_exclusivity",
        "biologics",
        "bla_number reference_product_name exclusivity_type exclusivity_end_date notes",
        required="bla_number",
        refers_to="pb_dim_product bla_number",
    ),
    _build_table_rule(
        "rxnorm_dim_ingredient",
        "concepts",
        "ingredient_rxcui generic_name atc_class orphan_flag specialty_flag",
        required="ingredient_rxcui",
        key="ingredient_rxcui",
    ),
    _build_table_rule(
        "rxnorm_dim_product",
        "concepts",
        "product_rxcui ingredient_rxcui rx_tty preferred_name brand_name generic_name "
        "dosage_form route strength",
        required="product_rxcui ingredient_rxcui",
        key="product_rxcui",
        refers_to="rxnorm_dim_ingredient ingredient_rxcui",
    ),
    _build_table_rule(
        "rxnorm_dim_productpack",
        "concepts",
        "ingredient_rxcui product_rxcui ndc11 pack_size uom units_per_pack gtin "
        "refrigerated_flag is_current",
        required="product_rxcui ndc11",
        refers_to="rxnorm_dim_product product_rxcui",
    ),
)

# Header rules by file kind and target column: the aliases seen in source files, followed by
# fallbacks, which also match as substrings and apply only when no alias matches.
_APPLICATION_NUMBER_RULE = _build_header_rule(
    "appl_no",
    "applno applicationnumber newdrugapplicationnumber",
    "applno applicationnumber nda anda",
)
_PRODUCT_NUMBER_RULE = _build_header_rule(
    "product_no", "productno productnumber prodno", "productno prodno productnumber"
)
HEADER_RULES = {
    "application": (
        _APPLICATION_NUMBER_RULE,
        _build_header_rule(
            "appl_type", "appltype applicationtype", "appltype applicationtype type"
        ),
        _build_header_rule(
            "applicant_name",
            "applicantfullname applicant firm sponsor",
            "applicant applicantfullname firm sponsor",
        ),
        _build_header_rule(
            "appl_status", "applstatus status", "status applicationstatus"
        ),
        _build_header_rule(
            "first_approval_date",
            "firstapprovaldate originalapprovaldate approvaldate",
            "firstapprovaldate originalapprovaldate approvaldate",
        ),
        _build_header_rule(
            "last_update_date",
            "filedate updatedate lastupdatedate",
            "lastupdatedate updatedate filedate",
        ),
    ),
    "exclusivity": (
        _APPLICATION_NUMBER_RULE,
        _PRODUCT_NUMBER_RULE,
        _build_header_rule(
            "exclusivity_code",
            "exclusivitycode exclusivity exclcode",
            "exclusivitycode exclusivity exccode",
        ),
        _build_header_rule(
            "exclusivity_end_date",
            "exclusivitydate enddate expirationdate expdate",
            "exclusivitydate enddate expirationdate expdate",
        ),
        _build_header_rule("notes", "notes note", "notes note comment"),
        _build_header_rule(
            "file_date",
            "filedate updatedate lastupdatedate",
            "filedate updatedate lastupdatedate",
        ),
    ),
    "patent": (
        _APPLICATION_NUMBER_RULE,
        _PRODUCT_NUMBER_RULE,
        _build_header_rule(
            "patent_no", "patentno patentnumber", "patentno patentnumber"
        ),
        _build_header_rule(
            "patent_expiration",
            "patentexpirationdate expirationdate expdate patentexpiredatetext",
            "patentexpirationdate expirationdate expdate",
        ),
        _build_header_rule(
            "patent_use_code", "patentusecode usecode", "patentusecode usecode"
        ),
        _build_header_rule(
            "drug_substance_flag",
            "drugsubstanceflag substance",
            "drugsubstanceflag substance",
        ),
        _build_header_rule(
            "drug_product_flag", "drugproductflag product", "drugproductflag product"
        ),
        _build_header_rule(
            "delist_requested",
            "delistrequested delistrequestflag delistflag",
            "delistrequested delistrequestflag",
        ),
        _build_header_rule(
            "pediatric_extension",
            "pediatricextension pediatric",
            "pediatricextension pediatric",
        ),
        _build_header_rule(
            "file_date",
            "filedate updatedate lastupdatedate submissiondate",
            "filedate updatedate lastupdatedate",
        ),
    ),
    "biologics": (
        _build_header_rule("nru", "nru"),
        _build_header_rule("applicant", "applicant"),
        _build_header_rule("bla_number", "blanumber"),
        _build_header_rule("proprietary_name", "proprietaryname"),
        _build_header_rule("proper_name", "propername"),
        _build_header_rule("strength", "strength"),
        _build_header_rule("dosage_form", "dosageform"),
        _build_header_rule("route_of_administration", "routeofadministration route"),
        _build_header_rule("marketing_status", "marketingstatus"),
        _build_header_rule("licensure", "licensure"),
        _build_header_rule("approval_date", "approvaldate"),
        _build_header_rule(
            "ref_product_proper_name", "refproductpropername referenceproductpropername"
        ),
        _build_header_rule(
            "ref_product_proprietary_name",
            "refproductproprietaryname referenceproductproprietaryname",
        ),
        _build_header_rule("date_of_first_licensure", "dateoffirstlicensure"),
        _build_header_rule("exclusivity_expiration_date", "exclusivityexpirationdate"),
        _build_header_rule(
            "first_interchangeable_exclusivity_exp_date",
            "firstinterchangeableexclusivityexpdate",
        ),
        _build_header_rule(
            "ref_product_exclusivity_exp_date", "refproductexclusivityexpdate"
        ),
        _build_header_rule(
            "orphan_exclusivity_exp_date",
            "orphanexclusivityexpdate orphexclusivityexpdate",
        ),
    ),
}
