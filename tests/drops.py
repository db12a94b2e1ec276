"""Two synthetic file drops that cover every validation rule and KPI boundary condition."""

from datetime import datetime

# At this run time, the KPI window covers March 1 onward.
NOW = datetime(2024, 3, 2, 12)

FIRST_DROP = {
    "container_movement_001.csv": """\
container_id,shipment_id,terminal_id,arrival_time,departure_time,status,gate_id,crane_id,weight
C1,S1,T1,2024-03-01 10:59:00,2024-03-01 11:01:00,departed,G1,K1,1200.5
C2,S1,T1,2024-03-01 08:00:00,2024-03-02 10:30:00,In_Yard,G1,K2,900
C3,S2,T2,2024-03-01 10:50:00,2024-03-01 10:10:00,DEPARTED,G2,K1,heavy
C4,S9,,2024-03-02 00:00:00,2024-03-02 05:00:00,null,G2,K2,"1,200"

C5,S3,T2,2024-02-29 23:59:59,2024-03-01 02:00:00,departed,G1,K1,700
C6,S4,T1,2024-03-01 00:00:00,2024-03-01 04:00:00,departed,G1,K1,650
NULL,S1,T1,bad,2024-03-01 12:00:00,departed,G1,K1,100
C7,,T1,2024-03-01 09:00:00,2024-03-01 12:00:00,departed,G1,K1,100
C8,S1,T1,2024-02-30 09:00:00,2024-03-01 12:00:00,departed,G1,K1,100
C9,S1,T1,2024-03-01 09:00:00,,in_yard,G1,K1,100
C10,S1,T1,2024-03-01 11:01:00,2024-03-01 10:59:00,departed,G1,K1,100
""",
    "shipment_details_001.csv": """\
shipment_id,vessel_name,carrier,origin_port,destination_port,eta,etd,voyage_no
S1,"Aurora, II",NORTH,P1,P2,2024-03-01 09:00:00,2024-03-02 09:00:00,V1
S2,Boreal,SOUTH,P2,P3,2024-03-01 10:00:00,2024-03-01 10:00:00,V2
S3,Cirrus,SOUTH,P3,P1,2024-02-29 20:00:00,2024-03-01 20:00:00,V3
S4,Dorado,NORTH,P1,P3,2024-03-01 00:00:00,2024-03-01 18:00:00,V4
,Echo,NORTH,P1,P2,2024-03-01 09:00:00,2024-03-02 09:00:00,V5
S6,Fjord,NORTH,P1,P2,01/03/2024,2024-03-02 09:00:00,V6
S7,Gale,NORTH,P1,P2,2024-03-01 09:00:00,NULL,V7
S9,Halo,SOUTH,P1,P2,2024-03-02 09:00:00,2024-03-02 08:59:59,V9
""",
    "eu_customs_data_001.csv": """\
container_id,import_export,clearance_status,clearance_time,officer_id,tariff_code
C1,IMPORT,HOLD,2024-03-01 12:00:00,O1,0101
C1,IMPORT,CLEARED,2024-03-02 11:00:00,O2,0101
C2,EXPORT,cleared,2024-03-02 08:59:00,O1,0202
C3,IMPORT,SCAN_REQUIRED,2024-03-01 13:00:00,O3,0303
C99,IMPORT,CLEARED,2024-03-01 15:00:00,O1,0404
,IMPORT,CLEARED,2024-03-01 15:00:00,O1,0101
C4,IMPORT,CLEARED,soon,O1,0101
C5,EXPORT,,2024-03-01 15:00:00,O1,0101
C6,EXPORT, HOLD,2024-03-01 15:00:00,O1,0101
""",
}

# C11 makes its shipment on time, C12 adds a terminal, and C13 is late data outside the KPI window.
SECOND_DROP = {
    "container_movement_002.csv": """\
container_id,shipment_id,terminal_id,arrival_time,departure_time,status,gate_id,crane_id,weight
C11,S2,T1,2024-03-01 09:30:00,2024-03-01 15:00:00,departed,G1,K1,500
C12,S3,T3,2024-03-02 06:00:00,2024-03-02 09:00:00,departed,G1,K1,500
C13,S3,T2,2024-02-28 06:00:00,2024-02-28 09:00:00,departed,G1,K1,500
""",
}
