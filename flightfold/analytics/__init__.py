"""Flight analytics: punctuality, airport traffic, aircraft, slots and the route network."""
