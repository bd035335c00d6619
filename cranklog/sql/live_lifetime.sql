-- with: fleet_lifetime
SELECT * FROM fleet_lifetime
