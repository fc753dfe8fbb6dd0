"""Named jobs. Each takes a Spark session and the folder holding the raw tables.

Every job reads whole tables with explicit schemas and returns a DataFrame;
jobs with side outputs (quarantines, staged tables, fitted vocabularies) also
write them under an output folder.
"""
