"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state, keyed by job
name together with the job. Each statement reads the register tables registered as views under their own names;
the tests compare every job with its statement."""

from __future__ import annotations

from addrforge.plans import  conform_jobs, feature_jobs, parcel_jobs, register_jobs

ORACLES: dict[str, tuple] = {
    "house_number_sentinels": (register_jobs.house_number_sentinels, register_jobs.HOUSE_NUMBER_SENTINELS_SQL),
    "enrich_house_streets": (register_jobs.enrich_house_streets, register_jobs.ENRICH_HOUSE_STREETS_SQL),
    "bilingual_street_labels": (register_jobs.bilingual_street_labels, register_jobs.BILINGUAL_STREET_LABELS_SQL),
    "merge_language_editions": (register_jobs.merge_language_editions, register_jobs.MERGE_LANGUAGE_EDITIONS_SQL),
    "latest_unit_versions": (register_jobs.latest_unit_versions, register_jobs.LATEST_UNIT_VERSIONS_SQL),
    "register_sample_by_date": (register_jobs.register_sample_by_date, register_jobs.REGISTER_SAMPLE_BY_DATE_SQL),
    "parcel_extent": (parcel_jobs.parcel_extent, parcel_jobs.PARCEL_EXTENT_SQL),
    "pivot_unit_designators": (register_jobs.pivot_unit_designators, register_jobs.PIVOT_UNIT_DESIGNATORS_SQL),
    "parse_point_text": (register_jobs.parse_point_text, register_jobs.PARSE_POINT_TEXT_SQL),
    "first_former_code": (feature_jobs.first_former_code, feature_jobs.FIRST_FORMER_CODE_SQL),
    "split_former_codes": (feature_jobs.split_former_codes, feature_jobs.SPLIT_FORMER_CODES_SQL),
    "dedupe_source_records": (feature_jobs.dedupe_source_records, feature_jobs.DEDUPE_SOURCE_RECORDS_SQL),
    "distinct_field_values": (feature_jobs.distinct_field_values, feature_jobs.DISTINCT_FIELD_VALUES_SQL),
    "harmonize_field_names": (feature_jobs.harmonize_field_names, feature_jobs.HARMONIZE_FIELD_NAMES_SQL),
    "compose_house_number": (feature_jobs.compose_house_number, feature_jobs.COMPOSE_HOUSE_NUMBER_SQL),
    "field_preview": (feature_jobs.field_preview, feature_jobs.FIELD_PREVIEW_SQL),
    "split_full_address": (conform_jobs.split_full_address, feature_jobs.SPLIT_FULL_ADDRESS_SQL),
    "affix_chain_street": (conform_jobs.affix_chain_street, feature_jobs.AFFIX_CHAIN_STREET_SQL),
    "map_street_types": (conform_jobs.map_street_types, feature_jobs.MAP_STREET_TYPES_SQL),
    "regexp_fields": (conform_jobs.regexp_fields, feature_jobs.REGEXP_FIELDS_SQL),
    "format_join_fields": (conform_jobs.format_join_fields, feature_jobs.FORMAT_JOIN_FIELDS_SQL),
    "get_address_token": (conform_jobs.get_address_token, feature_jobs.GET_ADDRESS_TOKEN_SQL),
    "mph_to_kph": (conform_jobs.mph_to_kph, feature_jobs.MPH_TO_KPH_SQL),
    "scrub_coordinates": (feature_jobs.scrub_coordinates, feature_jobs.SCRUB_COORDINATES_SQL),
    "require_fields": (feature_jobs.require_fields, feature_jobs.REQUIRE_FIELDS_SQL),
    "swap_misplaced_unit": (feature_jobs.swap_misplaced_unit, feature_jobs.SWAP_MISPLACED_UNIT_SQL),
    "normalize_postcode": (feature_jobs.normalize_postcode, feature_jobs.NORMALIZE_POSTCODE_SQL),
    "split_city_state_zip": (feature_jobs.split_city_state_zip, feature_jobs.SPLIT_CITY_STATE_ZIP_SQL),
}
