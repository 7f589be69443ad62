"""Wide indicator tables: national trends, and regional capacity and staffing."""
