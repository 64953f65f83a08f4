"""Definitions of the two feeds: document schemas, mandatory fields and target tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from firmlake.functions.paths import add_field_at_path


@dataclass(frozen=True)
class TableSpec:
    """Specification of a table flattened from nested documents.

    ``columns`` maps each column name to a dotted path under ``raw_data``. If ``array_root`` is set,
    the table has one row per element of that top-level array; otherwise one row per document.
    """

    name: str
    columns: Mapping[str, str]
    array_root: str | None = None

    @property
    def element_paths(self) -> dict[str, str]:
        """The column-to-path mapping for columns nested under ``array_root``."""
        if self.array_root is None:
            return {}
        prefix = f"{self.array_root}."
        return {
            name: path for name, path in self.columns.items() if path.startswith(prefix)
        }

    def only(self, *names: str) -> TableSpec:
        """Return a copy with only the named columns, in the order given."""
        return replace(self, columns={name: self.columns[name] for name in names})

    def plus(self, **columns: str) -> TableSpec:
        """Return a copy with additional columns, given as ``name=path``."""
        return replace(self, columns={**self.columns, **columns})


@dataclass(frozen=True)
class Feed:
    """Configuration for one type of source document.

    ``name`` identifies the feed in file names and rules; ``label`` identifies it in the control log
    and in quarantine reasons. ``key`` is the top-level field holding a document's business key.
    ``schema`` declares the typed fields stored in staging; rules may reference other fields too.
    """

    name: str
    label: str
    staging_table: str
    key: str
    schema: StructType
    mandatory: tuple[str, ...]
    tables: tuple[TableSpec, ...]

    @cached_property
    def ruled_schema(self) -> StructType:
        """``schema`` extended with a string field for each undeclared path in the feed's rules."""
        rule_paths = [(path, None) for path in self.mandatory]
        for table in self.tables:
            paths = filter(None, [*table.columns.values(), table.array_root])
            rule_paths += [(path, table.array_root) for path in paths]
        schema = self.schema
        for path, array_root in sorted(rule_paths, key=lambda entry: -len(entry[0])):
            schema = add_field_at_path(schema, path, array_root)
        return schema

    def waiving(self, path: str) -> Feed:
        """Return a copy of the feed with the given mandatory path made optional."""
        if path not in self.mandatory:
            raise ValueError(f"{path!r} is not a mandatory path of {self.name}")
        return replace(self, mandatory=tuple(p for p in self.mandatory if p != path))


def _build_struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_STRING = StringType()
_LONG = LongType()

COMPANY_SCHEMA = _build_struct(
    duns=_STRING,
    primaryName=_STRING,
    registeredName=_STRING,
    defaultCurrency=_STRING,
    incorporatedDate=_STRING,
    fiscalYearEnd=_STRING,
    legalEntityIdentifier=_STRING,
    primaryIndustryCode=_build_struct(usSicV4=_STRING, usSicV4Description=_STRING),
    primaryAddress=_build_struct(
        addressCountry=_build_struct(name=_STRING),
        addressRegion=_build_struct(name=_STRING),
        continentalRegion=_build_struct(name=_STRING),
        streetAddress=_build_struct(line1=_STRING),
        postalCode=_STRING,
    ),
    businessEntityType=_build_struct(description=_STRING, dnbCode=_LONG),
    industryCodes=ArrayType(
        _build_struct(
            code=_STRING,
            description=_STRING,
            typeDescription=_STRING,
            typeDnBCode=_LONG,
            priority=_LONG,
        )
    ),
    stockExchanges=ArrayType(
        _build_struct(
            tickerName=_STRING,
            exchangeCountry=_build_struct(isoAlpha2Code=_STRING),
            exchangeName=_build_struct(description=_STRING),
        )
    ),
    tradeStyleNames=ArrayType(_build_struct(name=_STRING, priority=_LONG)),
    summary=_STRING,
)

FAMILY_TREE_SCHEMA = _build_struct(
    globalUltimateDuns=_STRING,
    transactionDetail=_build_struct(
        inLanguage=_STRING, transactionID=_STRING, transactionTimestamp=_STRING
    ),
    familyTreeMembers=ArrayType(
        _build_struct(
            duns=_STRING,
            primaryName=_STRING,
            startDate=_STRING,
            primaryAddress=_build_struct(
                addressCountry=_build_struct(name=_STRING),
                addressLocality=_STRING,
                postalCode=_STRING,
                streetAddress=_build_struct(line1=_STRING, line2=_STRING),
            ),
            primaryIndustryCode=_build_struct(
                usSicV4=_STRING, usSicV4Description=_STRING
            ),
            corporateLinkage=_build_struct(
                hierarchyLevel=_LONG, parent=_build_struct(duns=_STRING)
            ),
        )
    ),
)

# Column whitelist: maps the columns of the five warehouse tables to their source document paths.
COMPANY_DATA = TableSpec(
    "dw_company_data",
    {
        "duns": "duns",
        "primary_name": "primaryName",
        "registered_name": "registeredName",
        "sic_id": "primaryIndustryCode.usSicV4",
        "sic_description": "primaryIndustryCode.usSicV4Description",
        "default_currency": "defaultCurrency",
        "primary_address_country": "primaryAddress.addressCountry.name",
        "primary_address_region": "primaryAddress.continentalRegion.name",
        "primary_address_street": "primaryAddress.streetAddress.line1",
        "postal_code": "primaryAddress.postalCode",
        "business_entity_type": "businessEntityType.description",
        "business_dnb_code": "businessEntityType.dnbCode",
        "incorporated_date": "incorporatedDate",
        "fiscal_year_end": "fiscalYearEnd",
        "legal_entity_identifier": "legalEntityIdentifier",
    },
)
INDUSTRY_CODES = TableSpec(
    "dw_industry_code",
    {
        "code": "industryCodes.code",
        "duns": "duns",
        "description": "industryCodes.description",
        "type_description": "industryCodes.typeDescription",
        "type_dnb_code": "industryCodes.typeDnBCode",
        "priority": "industryCodes.priority",
    },
    array_root="industryCodes",
)
STOCK_EXCHANGES = TableSpec(
    "dw_stock_exchanges",
    {
        "duns": "duns",
        "stock_name": "stockExchanges.tickerName",
        "country": "stockExchanges.exchangeCountry.isoAlpha2Code",
        "exchange_name": "stockExchanges.exchangeName.description",
    },
    array_root="stockExchanges",
)
FAMILY_TREES = TableSpec(
    "dw_family_tree",
    {
        "global_duns": "globalUltimateDuns",
        "in_language": "transactionDetail.inLanguage",
        "transaction_id": "transactionDetail.transactionID",
        "transaction_timestamp": "transactionDetail.transactionTimestamp",
    },
)
FAMILY_MEMBERS = TableSpec(
    "dw_family_tree_members",
    {
        "duns": "familyTreeMembers.duns",
        "global_duns": "globalUltimateDuns",
        "primary_name": "familyTreeMembers.primaryName",
        "start_date": "familyTreeMembers.startDate",
        "address_country": "familyTreeMembers.primaryAddress.addressCountry.name",
        "address_locality": "familyTreeMembers.primaryAddress.addressLocality",
        "postal_code": "familyTreeMembers.primaryAddress.postalCode",
        "street1": "familyTreeMembers.primaryAddress.streetAddress.line1",
        "street2": "familyTreeMembers.primaryAddress.streetAddress.line2",
        "sic_id": "familyTreeMembers.primaryIndustryCode.usSicV4",
        "sic_description": "familyTreeMembers.primaryIndustryCode.usSicV4Description",
        "hierarchy_level": "familyTreeMembers.corporateLinkage.hierarchyLevel",
    },
    array_root="familyTreeMembers",
)

# Feed definitions. Missing mandatory paths are reported in the order listed here.
COMPANY_FEED = Feed(
    name="data_blocks",
    label="DataBlocks",
    staging_table="ods_datablocks_raw",
    key="duns",
    schema=COMPANY_SCHEMA,
    mandatory=(
        "duns",
        "primaryName",
        "primaryAddress.addressCountry.name",
        "primaryAddress.addressRegion.name",
        "primaryAddress.streetAddress.line1",
        "registeredName",
    ),
    tables=(COMPANY_DATA, INDUSTRY_CODES, STOCK_EXCHANGES),
)
FAMILY_TREE_FEED = Feed(
    name="family_tree",
    label="FamilyTree",
    staging_table="ods_familytree_raw",
    key="globalUltimateDuns",
    schema=FAMILY_TREE_SCHEMA,
    mandatory=("transactionDetail.transactionID", "globalUltimateDuns"),
    tables=(FAMILY_TREES, FAMILY_MEMBERS),
)
FEEDS = (COMPANY_FEED, FAMILY_TREE_FEED)
