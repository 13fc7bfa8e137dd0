-- uses: checked_property_types
SELECT code_type_local, type_local
FROM checked_property_types
WHERE reason IS NULL
