${extracts/records} ORDER BY additional_booster_dose DESC NULLS LAST, record_id LIMIT 100
