"""Batch jobs that read and write stored tables.

Jobs exchange data through a shared directory, where each output has a fixed name.
"""

CLEANED_TABLE = "cardio_cleaned"
PARSED_TABLE = "parsed_lines"
HEADERS_TABLE = "file_columns"
MALFORMED_TABLE = "malformed_lines"
QUARANTINE_TABLE = "quarantined_exams"
ASSESSMENTS_TABLE = "assessments"
TREES_TABLE = "deployed_trees"
MODEL_FOLDER = "risk_model"
