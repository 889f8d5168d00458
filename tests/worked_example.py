"""A synthetic dataset of 17 records, small enough to verify all four reports by hand."""

SAMPLE_RECORDS_CSV = """\
administration_date,supplier,region,age_range,males,females,first_dose,second_dose,\
previous_infection,additional_booster_dose,ISTAT_regional_code,region_name
2021-06-01,A,LOM,20-29,10,20,5,5,1,2,3,Lombardia
2021-06-01,B,LOM,12-19,30,,5,5,0,3,3,Lombardia
2021-06-02,A,LOM,20-29,99,99,5,5,1,1,3,Lombardia
2021-06-02,A,LOM,70-79,500,500,5,5,4,0,3,Lombardia
2021-06-01,A,TOS,12-19,2,4,1,1,0,2,9,Toscana
2021-06-01,A,LAZ,20-29,7,9,1,1,0,5,12,Lazio
2021-06-02,B,LAZ,30-39,-5,8,1,1,0,0,12,Lazio
2021-06-01,A,SIC,90+,1,1,50,10,1,1,19,Sicilia
2021-06-01,B,SIC,0-12,1,1,40,60,1,0,19,Sicilia
2021-06-01,B,SIC,0-12,1,1,40,60,1,0,19,Sicilia
2021-06-03,C,SAR,90+,1,1,45,,0,0,20,Sardegna
2021-06-03,C,XAP,20-29,6,8,1,1,0,2,4,Provincia X
2021-06-03,,SAR,40-49,11,12,1,1,1,1,20,Sardegna
2021-06-04,A,,12-19,2,2,1,1,0,2,,
,A,SIC,90+,1,1,70,70,0,0,19,Sicilia
2021-06-04,A,SIC,80-89,3,4,0,0,0,0,19,Sicilia
2021-06-04,B,SIC,12-19,5,,1,1,1,2,19,Sicilia
"""

DOCUMENT_COUNTS = {
    "zone_averages": 8,
    "top_first_dose": 5,
    "top_second_dose": 5,
    "top_dose_pairs": 5,
    "booster_share": 3,
    "supplier_profile": 3,
}
