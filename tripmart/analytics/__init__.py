"""Reports on top of the star schema: demand, routes, fleet, weather and estimates."""
