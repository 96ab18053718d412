-- orphan_reference_report: expected result in DuckDB SQL over the raw export tables.
WITH
enc_rows AS (SELECT *, row_number() OVER () AS rn FROM raw_encounters),
enc_first AS (SELECT * FROM enc_rows WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY rn) = 1),
patient_keys AS (SELECT DISTINCT md5(id) AS k FROM raw_patients WHERE id IS NOT NULL),
provider_keys AS (SELECT DISTINCT md5(id) AS k FROM raw_providers WHERE id IS NOT NULL),
payer_keys AS (SELECT DISTINCT md5(id) AS k FROM raw_payers WHERE id IS NOT NULL),
organization_keys AS (SELECT DISTINCT md5(id) AS k FROM raw_organizations WHERE id IS NOT NULL),
encounter_ids AS (SELECT DISTINCT id AS k FROM raw_encounters WHERE id IS NOT NULL),
payer_ids AS (SELECT DISTINCT id AS k FROM raw_payers WHERE id IS NOT NULL),
links AS (
    SELECT 'fact_encounters' AS fact_table, 'patient' AS reference, md5(patient) AS link, md5(patient) IN (SELECT k FROM patient_keys) AS resolved FROM enc_first
    UNION ALL SELECT 'fact_encounters', 'provider', md5(provider), md5(provider) IN (SELECT k FROM provider_keys) FROM enc_first
    UNION ALL SELECT 'fact_encounters', 'payer', md5(payer), md5(payer) IN (SELECT k FROM payer_keys) FROM enc_first
    UNION ALL SELECT 'fact_encounters', 'organization', md5(organization), md5(organization) IN (SELECT k FROM organization_keys) FROM enc_first
    UNION ALL SELECT 'fact_diagnoses', 'patient', md5(patient), md5(patient) IN (SELECT k FROM patient_keys) FROM raw_conditions
    UNION ALL SELECT 'fact_diagnoses', 'encounter', NULLIF(encounter, ''), NULLIF(encounter, '') IN (SELECT k FROM encounter_ids) FROM raw_conditions
    UNION ALL SELECT 'fact_prescriptions', 'patient', md5(patient), md5(patient) IN (SELECT k FROM patient_keys) FROM raw_medications
    UNION ALL SELECT 'fact_prescriptions', 'encounter', NULLIF(encounter, ''), NULLIF(encounter, '') IN (SELECT k FROM encounter_ids) FROM raw_medications
    UNION ALL SELECT 'fact_prescriptions', 'payer', NULLIF(payer, ''), NULLIF(payer, '') IN (SELECT k FROM payer_ids) FROM raw_medications
    UNION ALL SELECT 'fact_allergies', 'patient', md5(patient), md5(patient) IN (SELECT k FROM patient_keys) FROM raw_allergies
    UNION ALL SELECT 'fact_allergies', 'encounter', NULLIF(encounter, ''), NULLIF(encounter, '') IN (SELECT k FROM encounter_ids) FROM raw_allergies
    UNION ALL SELECT 'fact_lab_results', 'patient', md5(patient), md5(patient) IN (SELECT k FROM patient_keys) FROM raw_observations
    UNION ALL SELECT 'fact_lab_results', 'encounter', NULLIF(encounter, ''), NULLIF(encounter, '') IN (SELECT k FROM encounter_ids) FROM raw_observations)
SELECT fact_table, reference, count(*) AS rows, count(*) FILTER (WHERE link IS NULL) AS null_links,
       count(*) FILTER (WHERE link IS NOT NULL AND NOT resolved) AS unresolved
FROM links GROUP BY fact_table, reference
