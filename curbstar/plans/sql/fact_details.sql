-- The fact table without its surrogate keys, whose values are free.
SELECT fine_amount, street_code1, street_code2, street_code3, summons_number, plate_id, time_first_observed,
       house_number, street_name, intersecting_street, date_first_observed, law_section, sub_division,
       from_hours_in_effect, to_hours_in_effect, year, month
FROM facts
