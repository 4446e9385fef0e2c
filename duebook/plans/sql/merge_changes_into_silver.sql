WITH changes AS ${silver_changes}
SELECT * FROM ${merged_rows}
