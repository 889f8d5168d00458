${extracts/young_records} AND additional_booster_dose > 1
