"""Seven synthetic crashes for which every analysis result differs from a literal reading of its question.

Crash 1 has three deaths in a unit but a surviving male, and both NONE and real property damage.
Crash 2 has three males killed in three units, NA as a make and a ZIP code with a leading zero.
Crash 3 has a null make and the damage rating DAMAGED 10. Crash 4 has a null license class and injury count.
Crash 5 has exactly two deaths. Crash 6 has nulls in most categorical columns, and crash 7 has no person record.
"""

EXTRACTS = {
    "units": """\
CRASH_ID,UNIT_NBR,UNIT_DESC_ID,VEH_MAKE_ID,VEH_BODY_STYL_ID,VEH_COLOR_ID,VEH_LIC_STATE_ID,VEH_HNR_FL,\
CONTRIB_FACTR_1_ID,CONTRIB_FACTR_2_ID,VEH_DMAG_SCL_1_ID,VEH_DMAG_SCL_2_ID,FIN_RESP_TYPE_ID,DEATH_CNT
1,1,MOTOR VEHICLE,FORD,PICKUP,WHI,TX,Y,INFLUENCE - ALCOHOL,,DAMAGED 5,,PROOF OF LIABILITY INSURANCE,3
1,2,MOTOR VEHICLE,TOYOTA,"PASSENGER CAR, 4-DOOR",BLK,TX,N,NA,NA,DAMAGED 4,NA,NA,0
2,1,MOTOR VEHICLE,FORD,PICKUP,WHI,TX,Y,,INFLUENCE - ALCOHOL,NA,DAMAGED 6,LIABILITY INSURANCE POLICY,1
2,2,MOTOR VEHICLE,HONDA,MOTORCYCLE,RED,OK,N,NA,NA,NO DAMAGE,NA,NA,1
2,3,PEDESTRIAN,NA,NA,NA,NA,N,NA,NA,NA,NA,NA,1
3,1,MOTOR VEHICLE,,VAN,WHI,TX,Y,NONE,NA,DAMAGED 10,NA,LIABILITY INSURANCE POLICY,0
4,1,MOTOR VEHICLE,DODGE,PICKUP,BLK,NA,Y,NONE,NA,INVALID VALUE,NO DAMAGE,LIABILITY INSURANCE POLICY,3
5,1,MOTOR VEHICLE,FORD,VAN,NA,NA,Y,INFLUENCE - ALCOHOL,NA,DAMAGED 7,NA,PROOF OF LIABILITY INSURANCE,2
6,1,TOWED MOTOR VEHICLE,NISSAN,,,,Y,INFLUENCE - ALCOHOL,NA,DAMAGED 5,NA,LIABILITY INSURANCE POLICY,0
7,1,MOTOR VEHICLE,HONDA,POLICE MOTORCYCLE,BLK,OK,Y,NONE,NA,DAMAGED 4,NA,LIABILITY INSURANCE POLICY,3
""",
    "primary_person": """\
CRASH_ID,UNIT_NBR,PRSN_GNDR_ID,PRSN_ETHNICITY_ID,PRSN_AIRBAG_ID,DRVR_LIC_TYPE_ID,DRVR_LIC_CLS_ID,\
DRVR_LIC_STATE_ID,DRVR_ZIP,DEATH_CNT,TOT_INJRY_CNT
1,1,FEMALE,WHITE,NOT DEPLOYED,DRIVER LICENSE,CLASS C,Texas,76010,1,0
1,2,MALE,HISPANIC,DEPLOYED,DRIVER LICENSE,CLASS C,Texas,76010,0,1
2,1,MALE,WHITE,NOT DEPLOYED,COMMERCIAL DRIVER LIC.,CLASS A,Texas,07030,1,0
2,2,MALE,HISPANIC,NA,ID CARD,UNLICENSED,Texas,78521,1,0
2,3,MALE,NA,NA,NA,NA,NA,,1,0
3,1,UNKNOWN,WHITE,NOT DEPLOYED,DRIVER LICENSE,NA,Texas,75067,0,1
4,1,MALE,BLACK,DEPLOYED,DRIVER LICENSE,,Oklahoma,75052,1,
5,1,MALE,ASIAN,NOT DEPLOYED,DRIVER LICENSE,CLASS C,Texas,76010,1,
6,1,,,,DRIVER LICENSE,UNKNOWN,Texas,,0,0
""",
    "charges": """\
CRASH_ID,UNIT_NBR,CHARGE
1,1,SPEEDING
1,1,FAIL TO CONTROL SPEED
2,2,SPEEDING
3,1,SPEEDING
4,1,speeding
5,1,SPEEDING
6,1,SPEEDING
7,1,
99,1,SPEEDING
""",
    "damages": """\
CRASH_ID,DAMAGED_PROPERTY
1,NONE
1,FENCE
3,NONE
4,NONE
5,NONE1
6,
7,NONE
""",
}

FILES = {table: f"{table}.csv" for table in EXTRACTS}


def write_extracts(output_dir, **overrides):
    """Write the four CSV extracts, with optional per-table content overrides."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table, csv_text in (EXTRACTS | overrides).items():
        (output_dir / FILES[table]).write_text(csv_text, encoding="utf-8")
    return str(output_dir)
