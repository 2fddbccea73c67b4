speed, soc, pack_voltage, pack_current, pack_power, motor_power, lat, lon, elev
