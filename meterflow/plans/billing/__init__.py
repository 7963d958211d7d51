"""Bill facts and billed demand: extract, warehouse load, audits and reports."""
