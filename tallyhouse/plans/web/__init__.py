"""Traffic, page, experiment and product analytics for the e-commerce database."""
