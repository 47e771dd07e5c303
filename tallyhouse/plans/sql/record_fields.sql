SELECT record_id, file_name, entity, column_name,
    fields[list_position(names, column_name)] AS field_text
FROM (SELECT *, unnest(list_distinct(names)) AS column_name FROM $well_formed_records)
