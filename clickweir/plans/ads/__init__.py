"""Ad click analytics with a click cap to limit fraud."""
