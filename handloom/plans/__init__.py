"""DataFrame plans for the warehouse load, the report and the audits around them."""
