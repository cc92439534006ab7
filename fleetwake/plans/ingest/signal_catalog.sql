-- The built-in wire names, their signals and the labels of the state signals.
SELECT *
FROM (VALUES
    ('ignition_status', 'IgnitionRunStatus', ['off', 'accessory', 'run', 'start']),
    ('engine_start', 'EngineStatus',
     ['off', 'engine_start', 'engine_run_CSER', 'engine_running', 'engine_disabled', 'engine_start_cold_cat']),
    ('charger_type', 'ChargerType', ['EVSE_Not_Detected', 'AC_Level1_120v', 'AC_Level2_120v', 'DC_Fast_Charging']),
    ('charge_ready_status', 'ChargeStatus',
     ['NotReady', 'ChargeWait', 'BatteryChargeReady', 'Charging', 'ChargeComplete', 'Faulted']),
    ('vehicle_speed', 'VehicleSpeed', NULL),
    ('engine_speed', 'EngineSpeed', NULL),
    ('odometer', 'Odometer', NULL),
    ('latitude', 'Latitude', NULL),
    ('longitude', 'Longitude', NULL),
    ('fuel_level', 'FuelLevel', NULL),
    ('fuel_consumed_since_restart', 'FuelSinceRestart', NULL),
    ('battery_level', 'BatterySOC', NULL),
    ('electric_range', 'ElectricRange', NULL),
    ('range_per_charge_available', 'ElectricRange', NULL)
) AS known(wire_name, signal_name, state_labels)
