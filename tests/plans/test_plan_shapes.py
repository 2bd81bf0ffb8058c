"""Test that physical plans retain the column pruning and predicate pushdown needed to scale."""

import re

import pytest

from materia.plans.approved import queries as approved
from materia.plans.biologics import queries as biologics
from materia.plans.concepts import queries as concepts
from materia.plans.markets import queries as markets
from tests.support.data import get_executed_plan, settings

# Disable automatic broadcast joins to simulate large tables, and avoid truncating plan output.
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "10000",
}


@pytest.fixture
def plan_of(spark, awkward):
    with settings(spark, NO_BROADCAST_CONF):
        yield lambda query: get_executed_plan(query(spark, awkward.path))


def test_unused_columns_are_pruned(plan_of):
    (schema,) = re.findall(
        "ReadSchema: struct<(.*)>", plan_of(approved.ob_dim_product_te)
    )
    assert schema == "appl_no:string,product_no:string,te_code:string"


def test_endpoint_and_folder_filters_are_pushed_down(plan_of):
    assert "EqualTo(endpoint,allrelated)" in plan_of(concepts.related_concepts)
    assert "EqualTo(http_status,200)" in plan_of(concepts.rxnorm_dim_product)
    assert "EqualTo(folder,biologics)" in plan_of(biologics.ragged_record_audit)
