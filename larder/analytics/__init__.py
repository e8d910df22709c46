"""Reports on the star schema: demand, products, customers and their buying habits."""
