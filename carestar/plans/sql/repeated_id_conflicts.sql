-- repeated_id_conflicts: expected result in DuckDB SQL over the raw export tables.
-- Versions count the distinct values of a column among the rows of one id, NULL counted as a value.
WITH
cells AS (
    SELECT 'patients' AS table_name, id, unnest([{'column_name': 'birthdate', 'value': birthdate}, {'column_name': 'deathdate', 'value': deathdate}, {'column_name': 'ssn', 'value': ssn}, {'column_name': 'drivers', 'value': drivers}, {'column_name': 'passport', 'value': passport}, {'column_name': 'prefix', 'value': prefix}, {'column_name': 'first', 'value': first}, {'column_name': 'last', 'value': last}, {'column_name': 'suffix', 'value': suffix}, {'column_name': 'maiden', 'value': maiden}, {'column_name': 'marital', 'value': marital}, {'column_name': 'race', 'value': race}, {'column_name': 'ethnicity', 'value': ethnicity}, {'column_name': 'gender', 'value': gender}, {'column_name': 'birthplace', 'value': birthplace}, {'column_name': 'address', 'value': address}, {'column_name': 'city', 'value': city}, {'column_name': 'state', 'value': state}, {'column_name': 'county', 'value': county}, {'column_name': 'fips', 'value': fips}, {'column_name': 'zip', 'value': zip}, {'column_name': 'lat', 'value': lat}, {'column_name': 'lon', 'value': lon}, {'column_name': 'healthcare_expenses', 'value': healthcare_expenses}, {'column_name': 'healthcare_coverage', 'value': healthcare_coverage}, {'column_name': 'income', 'value': income}], recursive := true) FROM raw_patients WHERE id IS NOT NULL
    UNION ALL
    SELECT 'providers' AS table_name, id, unnest([{'column_name': 'organization', 'value': organization}, {'column_name': 'name', 'value': name}, {'column_name': 'gender', 'value': gender}, {'column_name': 'specialty', 'value': specialty}, {'column_name': 'address', 'value': address}, {'column_name': 'city', 'value': city}, {'column_name': 'state', 'value': state}, {'column_name': 'zip', 'value': zip}, {'column_name': 'lat', 'value': lat}, {'column_name': 'lon', 'value': lon}, {'column_name': 'encounters', 'value': encounters}, {'column_name': 'procedures', 'value': procedures}], recursive := true) FROM raw_providers WHERE id IS NOT NULL
    UNION ALL
    SELECT 'payers' AS table_name, id, unnest([{'column_name': 'name', 'value': name}, {'column_name': 'address', 'value': address}, {'column_name': 'city', 'value': city}, {'column_name': 'state_headquartered', 'value': state_headquartered}, {'column_name': 'zip', 'value': zip}, {'column_name': 'phone', 'value': phone}, {'column_name': 'amount_covered', 'value': amount_covered}, {'column_name': 'amount_uncovered', 'value': amount_uncovered}, {'column_name': 'revenue', 'value': revenue}, {'column_name': 'covered_encounters', 'value': covered_encounters}, {'column_name': 'uncovered_encounters', 'value': uncovered_encounters}, {'column_name': 'covered_medications', 'value': covered_medications}, {'column_name': 'uncovered_medications', 'value': uncovered_medications}, {'column_name': 'covered_procedures', 'value': covered_procedures}, {'column_name': 'uncovered_procedures', 'value': uncovered_procedures}, {'column_name': 'unique_customers', 'value': unique_customers}, {'column_name': 'qols_avg', 'value': qols_avg}], recursive := true) FROM raw_payers WHERE id IS NOT NULL
    UNION ALL
    SELECT 'organizations' AS table_name, id, unnest([{'column_name': 'name', 'value': name}, {'column_name': 'address', 'value': address}, {'column_name': 'city', 'value': city}, {'column_name': 'state', 'value': state}, {'column_name': 'zip', 'value': zip}, {'column_name': 'lat', 'value': lat}, {'column_name': 'lon', 'value': lon}, {'column_name': 'phone', 'value': phone}, {'column_name': 'revenue', 'value': revenue}, {'column_name': 'utilization', 'value': utilization}], recursive := true) FROM raw_organizations WHERE id IS NOT NULL
    UNION ALL
    SELECT 'encounters' AS table_name, id, unnest([{'column_name': 'start', 'value': start}, {'column_name': 'stop', 'value': stop}, {'column_name': 'patient', 'value': patient}, {'column_name': 'organization', 'value': organization}, {'column_name': 'provider', 'value': provider}, {'column_name': 'payer', 'value': payer}, {'column_name': 'encounterclass', 'value': encounterclass}, {'column_name': 'code', 'value': code}, {'column_name': 'description', 'value': description}, {'column_name': 'base_encounter_cost', 'value': base_encounter_cost}, {'column_name': 'total_claim_cost', 'value': total_claim_cost}, {'column_name': 'payer_coverage', 'value': payer_coverage}, {'column_name': 'reasoncode', 'value': reasoncode}, {'column_name': 'reasondescription', 'value': reasondescription}], recursive := true) FROM raw_encounters WHERE id IS NOT NULL),
copies AS (
    SELECT 'patients' AS table_name, id, count(*) AS copies FROM raw_patients WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
    UNION ALL
    SELECT 'providers' AS table_name, id, count(*) AS copies FROM raw_providers WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
    UNION ALL
    SELECT 'payers' AS table_name, id, count(*) AS copies FROM raw_payers WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
    UNION ALL
    SELECT 'organizations' AS table_name, id, count(*) AS copies FROM raw_organizations WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
    UNION ALL
    SELECT 'encounters' AS table_name, id, count(*) AS copies FROM raw_encounters WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1),
versions AS (
    SELECT table_name, id, column_name,
           count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) AS versions
    FROM cells GROUP BY table_name, id, column_name)
SELECT v.table_name, v.id, v.column_name, v.versions, c.copies
FROM versions v JOIN copies c ON c.table_name = v.table_name AND c.id = v.id
WHERE v.versions > 1
