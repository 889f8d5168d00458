"""Time series analysis of the vaccination campaign.

All window functions here run over daily, weekly or monthly aggregates, never over raw records.
The partition size for a site or region is therefore bounded by the date range, not record count.
"""
